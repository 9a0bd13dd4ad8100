"""DuckDB reference implementations of the parts of the corpus queries expressible in SQL.

The tests validate the operators against these queries.
"""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASED_DOCS_SQL = """(
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)"""

NEAREST_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 20 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

WORD_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest(list_transform(range(1, len(words) - 1), lambda n: words[n : n + 2])) AS three
    FROM split),
covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS} AS words FROM {_LOWERCASED_DOCS_SQL}),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                 lambda n: array_to_string(words[n : n + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

IMPORTANCE_DRAWS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, false AS is_target, text FROM documents
          UNION ALL SELECT NULL, true, text FROM benchmark)),
features AS (
    SELECT doc_id, is_target, unnest(list_transform(
        range(1, len(words) - extra + 1),
        lambda n: array_to_string(words[n : n + extra], ' '))) AS feature
    FROM (SELECT *, unnest([0, 1, 2]) AS extra FROM split)),
-- The table of CRC-32: what eight steps of polynomial division make of each byte.
division AS (
    SELECT range AS byte, 0 AS step, range AS remainder FROM range(256)
    UNION ALL
    SELECT byte, step + 1, xor(remainder >> 1, (remainder & 1) * 3988292384)
    FROM division WHERE step < 8),
buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(feature), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: xor(crc >> 8, remainders[(xor(crc, byte) & 255) + 1]),
        4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features),
         (SELECT list(remainder ORDER BY byte) AS remainders FROM division WHERE step = 8)),
counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM features JOIN buckets USING (feature) GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000)
                                   / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts),
sums AS (
    SELECT doc_id, count(*) AS n, sum(gain)::BIGINT AS total
    FROM features JOIN buckets USING (feature) JOIN gains USING (bucket)
    WHERE NOT is_target GROUP BY doc_id),
scored AS (
    SELECT doc_id, len(words) >= 20 AS takes_part, coalesce(n, 0) AS n_features,
           coalesce(total, 0) AS weight,
           ('0x' || left(sha256('42:' || doc_id), 8))::BIGINT::DOUBLE AS draw,
           weight + floor(-1000 * ln(-ln((draw + 0.5) / 4294967296)))::BIGINT AS score
    FROM split LEFT JOIN sums USING (doc_id) WHERE NOT is_target),
placed AS (
    SELECT *, row_number() OVER (ORDER BY takes_part DESC, score DESC, doc_id) AS place,
           5 * count(*) FILTER (takes_part) OVER () // 100 AS n_drawn
    FROM scored)
SELECT doc_id, n_features, weight, score, if(place <= n_drawn, place, NULL) AS rank FROM placed
"""

TRAINING_TRIPLES_SQL = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE label IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike,
           list_inner_product(a.v, c.v)::BIGINT AS score
    FROM usable a JOIN usable c ON a.vec_id <> c.vec_id AND len(a.v) = len(c.v)
    WHERE a.vec_id % 50 = 0),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT
           AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""
