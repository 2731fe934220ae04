import hashlib
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from tillstream.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def made_up():
    """Invented texts: random letters, repeated letters, many scripts, white space and control strings."""
    rng = random.Random(9)
    pools = ["abcdefghijklmnopqrstuvwxyz", "aab", "the ing and ion er", "AÉéßİıΣσς ñüŒ", "0123456789 .,'", "'s't're've'm'll'd xX",
             "漢字かな한국어 ا ب ت", "\t\n\x0b\x0c\r\x1c\x1f\x85 ​ 　 a", "é ö ﬁ ½ ² Ⅷ", "😀👍🏽‍!?#<|>"]
    texts = ["".join(rng.choice(rng.choice(pools[:k + 1])) for _ in range(rng.randrange(1, 90))) for k in range(len(pools)) for _ in range(150)]
    texts += ["<|endoftext|>", "a<|startoftext|>B <|ENDOFTEXT|> <|endoftext|><|endoftext|>", "", " ", "a" * 3000, "ΑΣ ΟΔΟΣ. Σ", "\x00\x7f"]
    return texts


def test_words_equal_library(library):
    vocabulary = bpe.Vocabulary(bpe._read(PATH))
    for text in made_up():
        assert array("i", vocabulary.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_token_name_is_encoded_like_library(library):
    vocabulary = bpe.Vocabulary(bpe._read(PATH))
    texts = [t.removesuffix("</w>") for t in bpe._names(bpe._read(PATH)).values()]
    for text, ids in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert array("i", vocabulary.encode(text)).tolist() == ids.ids, text


def test_report(spark, library):
    texts = [*enumerate(made_up())] + [(5, None), (None, "null id"), (7, "again"), (7, "again")]
    out = bpe.encoding_report(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), PATH).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)


def test_one_pass_equals_two(spark):
    texts = spark.createDataFrame([*enumerate(made_up()[::20])] + [(-1, None)], "doc_id long, text string")
    two = bpe.decode(bpe.encode(texts, PATH), PATH)
    assert sorted(bpe.encode_and_decode(texts, PATH).collect(), key=str) == sorted(two.collect(), key=str)


def test_empty_table(spark):
    assert bpe.encoding_report(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
