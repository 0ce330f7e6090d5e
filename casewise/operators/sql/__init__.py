"""Reference SQL for the analytics, written as plain joins over the stored tables.

Each statement states what one job returns, in DuckDB's dialect, over views
named like the tables (``case_reports``, ``case_drugs``, ...). They count
joined rows literally, so tests that compare them with the Spark jobs also
check the jobs' pre-aggregation rewrites. The per-job ``.sql`` files sit in
this folder; statements built from other statements are composed here.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference statement for job ``name``."""
    if name in _COMPOSED:
        return _COMPOSED[name]()
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def title_case_sql(expr: str) -> str:
    """DuckDB title case per run of letters, as the jobs' display names use."""
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
        f"lambda t: upper(substring(t, 1, 1)) || lower(substring(t, 2))), '') END"
    )


def _drug_summary() -> str:
    return f"""
WITH kpis AS ({load('report_kpis')}),
tops AS ({load('top_reactions')})
SELECT c.slug,
       c.ordinal,
       trim(CASE WHEN strpos(c.label, '(') > 0 THEN substring(c.label, 1, strpos(c.label, '(') - 1)
                 ELSE c.label END) AS name,
       CASE WHEN strpos(c.label, '(') > 0
            THEN trim(replace(substring(c.label, strpos(c.label, '(') + 1), ')', ''))
            ELSE '' END AS drug_class,
       CAST(coalesce(k.total_reports, 0) AS BIGINT) AS total_reports,
       CAST(coalesce(k.pct_serious, 0.0) AS DOUBLE) AS pct_serious,
       CAST(coalesce(k.death_reports, 0) AS BIGINT) AS deaths,
       coalesce({title_case_sql('t.reaction_term')}, '—') AS top_reaction
FROM drug_catalog c
LEFT JOIN kpis k ON k.slug = c.slug
LEFT JOIN tops t ON t.slug = c.slug AND t.rank = 1
"""


def _top_drugs() -> str:
    return f"""
WITH summary AS ({_drug_summary()}),
top AS (
    SELECT name, total_reports, ordinal FROM summary
    ORDER BY total_reports DESC, ordinal LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY total_reports DESC, ordinal) AS INTEGER) AS rank,
       name AS drug,
       CAST(total_reports AS BIGINT) AS count,
       CASE WHEN max(total_reports) OVER () = 0 THEN NULL
            ELSE round_even(CAST(total_reports AS DOUBLE) / CAST(max(total_reports) OVER () AS DOUBLE) * 100.0, 1)
       END AS pct
FROM top
"""


def _top_reactions_overall() -> str:
    return f"""
WITH counted AS (
    SELECT x.reaction_term, count(*) AS c
    FROM case_drugs d
    JOIN case_reports r ON r.safety_report_id = d.safety_report_id
    JOIN case_reactions x ON x.safety_report_id = d.safety_report_id
    WHERE d.drug_role = '1' AND x.reaction_term IS NOT NULL
    GROUP BY x.reaction_term
),
top AS (SELECT * FROM counted ORDER BY c DESC, reaction_term LIMIT 10),
total AS (SELECT count(*) AS n FROM case_reports)
SELECT CAST(row_number() OVER (ORDER BY c DESC, reaction_term) AS INTEGER) AS rank,
       {title_case_sql('reaction_term')} AS reaction,
       CAST(c AS BIGINT) AS count,
       round_even(CAST(c AS DOUBLE) / CAST(n AS DOUBLE) * 100.0, 2) AS pct
FROM top, total
"""


def _recent_events() -> str:
    drug = "d.medicinal_product"
    term = "x.reaction_term"
    return f"""
WITH triples AS (
    SELECT r.receipt_date, r.safety_report_id, d.drug_seq, x.reaction_seq,
           {drug} AS product, {term} AS term, r.serious, r.serious_death
    FROM case_reports r
    JOIN case_drugs d ON d.safety_report_id = r.safety_report_id
    JOIN case_reactions x ON x.safety_report_id = r.safety_report_id
    WHERE r.receipt_date IS NOT NULL AND d.drug_role = '1'
      AND d.medicinal_product IS NOT NULL AND x.reaction_term IS NOT NULL
    ORDER BY r.receipt_date DESC, r.safety_report_id, d.drug_seq, x.reaction_seq
    LIMIT 8
)
SELECT CAST(row_number() OVER (ORDER BY receipt_date DESC, safety_report_id, drug_seq, reaction_seq) AS INTEGER)
           AS rank,
       CASE WHEN product = '' THEN '—' ELSE {title_case_sql('product')} END AS drug,
       CASE WHEN term = '' THEN '—' ELSE {title_case_sql('term')} END AS reaction,
       strftime(receipt_date, '%Y-%m-%d') AS date,
       coalesce(serious, false) AS serious,
       coalesce(serious_death, false) AS fatal,
       CAST(NULL AS VARCHAR) AS outcome
FROM triples
"""


_COMPOSED = {
}
