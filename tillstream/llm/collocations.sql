-- The phrases of each language whose words belong together most closely, by counting every phrase.
-- Phrases are lists of words, so that parts of a phrase can be looked up.
with pieces as (
  select coalesce(lang, 'und') as lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\x0A-\x0D]')) as piece
  from documents),
split as (select lang, regexp_extract_all(piece, '[^\x20\x09]+') as w from pieces),
totals as (select lang, sum(len(w)) as n from split group by lang),
counts as (
  select lang, w[i:i + k - 1] as phrase, count(*) as f
  from (select lang, w, k, unnest(range(1, len(w) - k + 2)) as i from split, (select unnest([1, 2, 3, 4]) as k))
  group by all having count(*) >= 30),
cuts as (
  select p.lang, p.phrase, p.f as a, k, x.f as l, y.f as r, 2000000::hugeint * p.f // (x.f + y.f) as score
  from (select *, unnest(range(1, len(phrase))) as k from counts where len(phrase) > 1) p
  join counts x on x.lang = p.lang and x.phrase = p.phrase[:k]
  join counts y on y.lang = p.lang and y.phrase = p.phrase[k + 1:]),
scored as (select * from cuts qualify row_number() over (partition by lang, phrase order by score, k) = 1),
replaced as (
  select distinct p.lang, p.phrase
  from (select lang, f, phrase, unnest(range(1, len(phrase))) as size from counts where len(phrase) > 2) longer
  cross join lateral (select unnest(range(1, len(longer.phrase) - size + 2)) as i) places
  join counts p on p.lang = longer.lang and p.phrase = longer.phrase[i:i + size - 1]
  where 100 * longer.f >= 80 * p.f),
ranked as (
  select lang, array_to_string(phrase, ' ') as phrase, a, l, r, score,
         row_number() over (partition by lang order by score desc, a desc, array_to_string(phrase, ' ')) as rank
  from scored anti join replaced using (lang, phrase))
select lang, rank, phrase, a, l, r, n::bigint as n, score::bigint as score
from ranked join totals using (lang)
where rank <= 2000
