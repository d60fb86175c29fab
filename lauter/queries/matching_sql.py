"""Brute-force reference SQL for the matching jobs. Suitable for small tables only."""

# DuckDB's levenshtein operates on bytes, so first map each code point in a name pair to a single ASCII character.
_SIMILAR_PAIRS = """
named AS (
    SELECT *, string_split(lower(trim(name, ' ')), '') AS letters FROM breweries
    WHERE postal_code <> '' AND trim(name, ' ') <> ''
), neighbours AS (
    SELECT a.ingest_seq AS seq_a, b.ingest_seq AS seq_b, a.id AS id_a, b.id AS id_b,
           a.letters AS letters_a, b.letters AS letters_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b USING (country, postal_code) WHERE a.ingest_seq < b.ingest_seq
), alike AS (
    SELECT seq_a, seq_b, id_a, id_b,
           CAST(levenshtein(array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_a], ''),
                            array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_b], '')) AS INT)
               AS distance
    FROM neighbours WHERE distance <= 2
)"""

# Computes connected components. Requires a preceding "links (a, b)" CTE.
_COMPONENTS = """
edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached (ingest_seq, origin) AS (
    SELECT ingest_seq, ingest_seq FROM breweries
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = ingest_seq WHERE origin < b
), components AS (
    SELECT ingest_seq, min(origin) AS lowest FROM reached GROUP BY ingest_seq
)"""

SIMILAR_LISTING_PAIRS = (
    f"WITH {_SIMILAR_PAIRS} SELECT * FROM alike WHERE coalesce(id_a <> id_b, true)"
)

RELATED_LISTING_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT ingest_seq, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, lower(trim(website_url, ' ')) AS site
    FROM breweries
), links (a, b) AS (
    SELECT ingest_seq, min(ingest_seq) OVER (PARTITION BY digits) FROM contacts
    WHERE length(digits) >= 7 AND trim(digits, '0') <> ''
    UNION ALL
    SELECT ingest_seq, min(ingest_seq) OVER (PARTITION BY site) FROM contacts WHERE site <> ''
), {_COMPONENTS}
SELECT ingest_seq, id, lowest AS group_seq, count(*) OVER (PARTITION BY lowest) AS group_size
FROM breweries JOIN components USING (ingest_seq)
"""

GOLD_COUNTS_RESOLVED = f"""
WITH RECURSIVE {_SIMILAR_PAIRS}, links (a, b) AS (
    SELECT seq_a, seq_b FROM alike
    UNION ALL
    SELECT ingest_seq, min(ingest_seq) OVER (PARTITION BY id) FROM breweries WHERE id IS NOT NULL
), {_COMPONENTS}, places AS (
    SELECT country, brewery_type, count(*) OVER (PARTITION BY lowest) AS listings
    FROM breweries JOIN components USING (ingest_seq)
    QUALIFY row_number() OVER (PARTITION BY lowest ORDER BY written_on DESC, ingest_seq) = 1
)
SELECT country, brewery_type, count(*) AS place_count, CAST(sum(listings) AS BIGINT) AS listing_count
FROM places GROUP BY ALL
"""
