"""DuckDB reference SQL for the corpus queries, covering the results that do not depend on a model or randomness."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

# Omits the sampled word counts. Water-filling: the weight scale rises until the set of capped sources stops changing.
SOURCE_TARGETS = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_SQL.format(text="text")}) AS size FROM documents),
sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT CAST(0 AS DOUBLE) AS level
    UNION
    SELECT (1.5 * sum(source_size) - sum(if(level * weight >= 2 * source_size, 2 * source_size, 0)))
        / sum(weight) FILTER (level * weight < 2 * source_size)
    FROM levels, sources GROUP BY level
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)"""

SECRET_COUNTS = f"""
SELECT doc_id,
    len(list_filter(regexp_extract_all(whole, '{_ASSIGNMENT_PATTERN}', 1), lambda found: length(found) >= 6)) AS n_assign,
    len(list_filter(regexp_extract_all(whole, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20)) AS n_access,
    len(list_filter(regexp_extract_all(whole, '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)"""

_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda start: array_to_string(words[start : start + 4], ' ')
    )) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_SQL)} AS words FROM documents) WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY 1, 2
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS goal FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = goal
)
SELECT doc_id, n_shingles, min(goal) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
