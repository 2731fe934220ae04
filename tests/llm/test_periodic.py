import random
import re

from tillstream.llm import periodic, words


def plain_runs(text: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying all periods at all places."""
    found = {}
    for q in range(1, len(text) // 4 + 1):
        i = 0
        while i + q < len(text):
            j = i
            while j + q < len(text) and text[j] == text[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapsed(text: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(text) if i not in dropped)


def drawn_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "x " * 3000, "a b " * 4 + "a b", "Ä ö " * 9]
    for k in range(250):
        letters = "ab" if k % 3 else "abcdefgh"
        text = []
        while len(text) < 60:
            piece = [rng.choice(letters) for _ in range(rng.randint(1, 6))]
            text += piece * rng.choice([1, 1, 3, 4, 5]) + piece[:rng.randint(0, len(piece))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(text))
    texts.append(" ".join(str(k % 200 if k > 1000 else k) for k in range(2500)))
    return texts


def test_runs_equal_those_found_by_trying_everything(spark):
    texts = drawn_texts()
    rows = [(k, t, "own") for k, t in enumerate([*texts, texts[20]])]
    out = periodic.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert len(out) == len(rows)
    for r in out:
        text = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = plain_runs(text)
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(text)
        assert r.collapsed == plain_collapsed(text, runs)


def test_report_names_the_run_with_most_rounds(spark):
    rows = [(1, "x y " * 5 + "- " + "a b c " * 6), (2, "a b " * 6 + "- " + "c d " * 6), (3, "plain text"), (None, None)]
    out = {r.doc_id: r for r in periodic.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1][1:6] == (2, 11, 18, 3, 6000)
    assert out[2][1:6] == (2, 0, 12, 2, 6000)
    assert out[3][1:6] == out[None][1:6] == (0, None, None, None, None)
    assert out[3].runs_sha256 == out[None].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_a_text_longer_than_a_piece(spark):
    text = " ".join(map(str, range(90_000))) + " spam" * 60_000
    out = periodic.find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(text) > words.PIECE_BYTES and [tuple(r) for r in out.runs] == [(90_000, 60_000, 1)]
    assert out.collapsed == text[:len(out.collapsed)] and out.collapsed.endswith("89999 spam")


def test_an_empty_table(spark):
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
