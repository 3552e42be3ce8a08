"""DuckDB statements of what a query returns, in their plainest form."""

# Every document goes through every order of the filters, one step at a time.
FILTER_AUDIT = r"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
),
failures AS (
    SELECT d.part,
           CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN EXISTS (SELECT 1 FROM docs e WHERE e.t = d.t AND e.doc_id < d.doc_id) THEN 'E' ELSE '' END AS failed,
           coalesce(l.quality = 1, false) AS good,
           coalesce(l.toxic = 1, false) AS toxic
    FROM docs d LEFT JOIN labels l USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
passes AS (
    SELECT part, filter_order, step, failed, good, toxic,
           filter_order[step] AS f,
           contains(failed, filter_order[step]) AS fails,
           regexp_matches(failed, '[' || filter_order[1:step - 1] || '-]') AS gone
    FROM failures, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
),
steps AS (
    SELECT part, filter_order, step, f,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (failed = f) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM passes GROUP BY ALL
)
SELECT part, filter_order, step::INTEGER AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, f)::BIGINT AS shapley
FROM steps
"""
