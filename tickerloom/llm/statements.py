"""Reference DuckDB SQL for selected corpus queries, used by the tests to compute expected results."""

CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, role AS given_role, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, given_role, text) AS said,
        coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '') AS trained,
        sum(24 + length(role) + length(replace(text, '<|', '<\|'))) AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256,
    formatted_chars::BIGINT AS formatted_chars
FROM joined
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), openings AS (
    SELECT lang, unnest([words[place : place + 4] FOR place IN generate_series(1, len(words))]) AS words FROM pieces
), frequent AS (
    SELECT lang, array_to_string(words[1:size], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, unnest(generate_series(1, len(words))) AS size FROM openings)
    GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM frequent WHERE size > 1
), absorbed AS (
    SELECT lang, array_to_string(words[opening:closing], ' ') AS phrase, f
    FROM candidates, generate_series(1, 5) o(opening), generate_series(1, 5) c(closing)
    WHERE opening < closing AND closing <= size AND closing - opening + 1 < size
), cuts AS (
    SELECT c.*, unnest(generate_series(1, size - 1)) AS k
    FROM candidates c ANTI JOIN absorbed a ON a.lang = c.lang AND a.phrase = c.phrase AND a.f >= c.f
), weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r, n,
        (1000 * c.f::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN totals ON totals.lang = c.lang
    JOIN frequent head ON head.lang = c.lang AND head.phrase = array_to_string(words[1:k], ' ')
    JOIN frequent rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), measured AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_distance(asking.vector, other.vector) AS score
    FROM usable asking JOIN usable other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM measured QUALIFY rank <= 10
"""
