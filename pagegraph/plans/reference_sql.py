"""Reference statements of the jobs, in DuckDB SQL over the input tables.

They state each result the plain way -- whole dump files concatenated and
split on tags, PageRank unrolled into one common table expression per step --
and serve as an independent check of the Spark plans, which compute the same
results chunk by chunk and step by step.  Tables are referenced by name
(``wiki_records``, ``adjacency_lines``, ``edge_lines``, ``rank_states``).

Literals: ``0.15e0`` and ``0.8500000238418579e0`` are doubles (a plain
``0.15`` would be a decimal); counts are cast to ``BIGINT``.
"""

from __future__ import annotations

# The shortest [[X]] with X on one line.  Java's '.' (used by the Spark jobs)
# excludes LF, CR, U+0085, U+2028 and U+2029; RE2's excludes only LF, so the
# class lists them.
LINK_REGEX = r"\[\[([^\n\r\x{85}\x{2028}\x{2029}]*?)\]\]"

DAMPING = "0.8500000238418579e0"
BASE = "0.15e0"

# Page blocks, pages, mentions, titles, clean edges, graph and in-degrees of
# the dump held in wiki_records.
DUMP_CTES = f"""
chunks AS (SELECT DISTINCT dump_file, byte_offset, xml FROM wiki_records),
files AS (
  SELECT dump_file, min(byte_offset) AS base, string_agg(xml, '' ORDER BY byte_offset) AS text
  FROM chunks GROUP BY dump_file),
segs AS (
  SELECT dump_file, base, s.seg, s.i
  FROM files, unnest(string_split(text, '<page>')) WITH ORDINALITY AS s(seg, i)),
placed AS (
  SELECT dump_file, seg, i,
         base + coalesce(sum(strlen(seg)) OVER (PARTITION BY dump_file ORDER BY i
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + (i - 2) * 6 AS byte_offset
  FROM segs),
blocks AS (
  SELECT dump_file, CAST(byte_offset AS BIGINT) AS byte_offset,
         '<page>' || split_part(seg, '</page>', 1) || '</page>' AS record
  FROM placed WHERE i > 1 AND contains(seg, '</page>')),
tagged AS (
  SELECT dump_file, byte_offset, record,
         instr(record, '<title>') AS ts, instr(record, '</title>') AS te,
         instr(record, '<text') AS bs
  FROM blocks),
pages AS (
  SELECT dump_file, byte_offset, record,
         substring(record, ts + 7, te - ts - 7) AS raw_title,
         replace(substring(record, ts + 7, te - ts - 7), ' ', '_') AS title,
         CASE WHEN bs > 0 AND strpos(substring(record, bs + 5), '</text>') > 0
              THEN substring(record, bs, 4 + strpos(substring(record, bs + 5), '</text>'))
              ELSE '' END AS body
  FROM tagged),
mentions AS (
  SELECT p.title AS src, m.markup,
         replace(split_part(m.markup, '|', 1), ' ', '_') AS dst,
         contains(m.markup, '|') AS piped
  FROM pages p, unnest(regexp_extract_all(p.body, '{LINK_REGEX}', 1)) AS m(markup)
  WHERE m.markup <> ''),
titles AS (SELECT DISTINCT title FROM pages),
edges AS (
  SELECT DISTINCT m.src, m.dst FROM mentions m JOIN titles t ON t.title = m.dst WHERE m.src <> m.dst),
graph AS (
  SELECT t.title, coalesce(g.links, CAST([] AS VARCHAR[])) AS links
  FROM titles t LEFT JOIN (SELECT src, list_sort(list(dst)) AS links FROM edges GROUP BY src) g
       ON g.src = t.title),
ins AS (
  SELECT t.title, CAST(count(e.src) AS BIGINT) AS in_links
  FROM titles t LEFT JOIN edges e ON e.dst = t.title GROUP BY t.title)
"""

# Adjacency lines parsed as the ranking job reads them, N and the kept lists.
ADJACENCY_CTES = """
parsed AS (
  SELECT line, substring(line, 1, instr(line, chr(9)) - 1) AS title,
         regexp_replace(substring(line, instr(line, chr(9)) + 1), chr(9) || '+$', '') AS rest
  FROM adjacency_lines),
adj AS (
  SELECT line, title, CASE WHEN rest = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rest, chr(9)) END AS links
  FROM parsed),
nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM adj),
kept AS (SELECT title, max(links) AS links FROM adj GROUP BY title)
"""

# Edge-list rows split into vertex declarations and links.
EDGE_CTES = """
rows_ AS (
  SELECT CASE WHEN dst = '@@' OR src = '@@' THEN 'vertex' ELSE 'link' END AS kind,
         CASE WHEN dst <> '@@' AND src = '@@' THEN dst ELSE src END AS src,
         CASE WHEN dst = '@@' OR src = '@@' THEN NULL ELSE dst END AS dst
  FROM edge_lines),
vertices AS (SELECT DISTINCT src AS title FROM rows_ WHERE kind = 'vertex'),
links_ AS (SELECT src, dst FROM rows_ WHERE kind = 'link'),
attached AS (
  SELECT v.title, coalesce(g.links, CAST([] AS VARCHAR[])) AS links
  FROM vertices v LEFT JOIN (SELECT src, list_sort(list(dst)) AS links FROM links_ GROUP BY src) g
       ON g.src = v.title)
"""

# Saved rank-state lines parsed, with each run's N and last complete iteration.
# The jobs that report or advance runs count a line saved twice once.
STATE_CTES = """
sp AS (
  SELECT run_id, iteration, line,
         CASE WHEN instr(line, chr(9)) > 0 THEN substring(line, 1, instr(line, chr(9)) - 1) ELSE line END AS title,
         CASE WHEN instr(line, chr(9)) > 0
              THEN regexp_replace(substring(line, instr(line, chr(9)) + 1), chr(9) || '+$', '') ELSE '' END AS rest
  FROM rank_states),
states AS (
  SELECT run_id, iteration, title,
         TRY_CAST((CASE WHEN rest = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rest, chr(9)) END)[1] AS DOUBLE) AS rank,
         (CASE WHEN rest = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rest, chr(9)) END)[2:] AS links
  FROM sp),
sizes AS (SELECT run_id, count(*) AS n FROM states WHERE iteration = 0 GROUP BY run_id),
counts AS (SELECT run_id, iteration, count(*) AS lines FROM states GROUP BY run_id, iteration),
complete AS (SELECT c.run_id, c.iteration, s.n FROM counts c JOIN sizes s USING (run_id) WHERE c.lines = s.n),
latest AS (SELECT run_id, max(iteration) AS k, any_value(n) AS n FROM complete GROUP BY run_id),
last_states AS (SELECT s.*, l.k, l.n FROM states s JOIN latest l USING (run_id) WHERE s.iteration = l.k)
"""


DISTINCT_STATE_CTES = STATE_CTES.replace("FROM rank_states)", "FROM (SELECT DISTINCT run_id, iteration, line FROM rank_states))")


def rank_steps(
    iterations: int = 8,
    damping: str = DAMPING,
    base: str = BASE,
    kept: str = "kept",
    n: str = "nn",
) -> str:
    """CTEs ``r0`` .. ``r<iterations>`` of the ranking update over ``kept(title, links)`` and ``n(n)``."""
    parts = [
        f"rent AS (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM {kept})",
        f"r0 AS (SELECT k.title, 1.0e0 / c.n AS rank FROM {kept} k, {n} c)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS (SELECT k.title, {base} / c.n + {damping} * coalesce(v.votes, 0.0e0) AS rank "
            f"FROM {kept} k CROSS JOIN {n} c LEFT JOIN (SELECT e.dst, sum(p.rank / e.deg) AS votes "
            f"FROM rent e JOIN r{i - 1} p ON p.title = e.src GROUP BY e.dst) v ON v.dst = k.title)"
        )
    return ",\n".join(parts)


def _report(snapshots=(1, 8), factor: str = "5.0e0") -> str:
    return " UNION ALL ".join(
        f"SELECT CAST({k} AS INTEGER) AS iteration, title, rank FROM r{k}, nn WHERE rank > {factor} / nn.n"
        for k in snapshots
    )


def _all_ranks(snapshots) -> str:
    return " UNION ALL ".join(f"SELECT CAST({k} AS INTEGER) AS iteration, title, rank FROM r{k}" for k in snapshots)


# ------------------------------------------------------------------ dump

READ_TAGGED_RECORDS = f"WITH {DUMP_CTES} SELECT dump_file, byte_offset, record FROM blocks"
EXTRACT_TITLES = f"WITH {DUMP_CTES} SELECT dump_file, byte_offset, raw_title AS title FROM pages"
EXTRACT_BODIES = f"WITH {DUMP_CTES} SELECT dump_file, byte_offset, body FROM pages"
EXTRACT_LINKS = f"WITH {DUMP_CTES} SELECT src, markup FROM mentions"
LINK_TARGETS = f"WITH {DUMP_CTES} SELECT src, split_part(markup, '|', 1) AS dst FROM mentions"
NORMALIZE_TITLES = f"WITH {DUMP_CTES} SELECT src, dst FROM mentions"
DROP_SELF_LINKS = f"WITH {DUMP_CTES} SELECT src, dst FROM mentions WHERE src <> dst"
REMOVE_RED_LINKS = (
    f"WITH {DUMP_CTES} SELECT m.src, m.dst FROM mentions m JOIN titles t ON t.title = m.dst WHERE m.src <> m.dst"
)
DISTINCT_LINKS = f"WITH {DUMP_CTES} SELECT DISTINCT src, dst FROM mentions WHERE src <> dst"
DISTINCT_PAGES = f"WITH {DUMP_CTES} SELECT title FROM titles"
BUILD_LINK_GRAPH = f"WITH {DUMP_CTES} SELECT title, links FROM graph"
IN_DEGREES = f"WITH {DUMP_CTES} SELECT title, in_links FROM ins"
DEGREE_DISTRIBUTION = f"""WITH {DUMP_CTES}
SELECT 'out' AS kind, CAST(len(links) AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS pages FROM graph GROUP BY len(links)
UNION ALL
SELECT 'in' AS kind, in_links AS degree, CAST(count(*) AS BIGINT) AS pages FROM ins GROUP BY in_links"""
ORPHAN_PAGES = f"WITH {DUMP_CTES} SELECT title FROM ins WHERE in_links = 0"
SINK_PAGES = f"WITH {DUMP_CTES} SELECT title FROM graph WHERE len(links) = 0"
TOP_LINKED_PAGES = f"""WITH {DUMP_CTES}
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, title) AS BIGINT) AS position, title, in_links
FROM ins ORDER BY in_links DESC, title LIMIT 100"""
RECIPROCAL_LINKS = f"""WITH {DUMP_CTES}
SELECT a.src AS page_a, a.dst AS page_b FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""
WANTED_PAGES = f"""WITH {DUMP_CTES}
SELECT m.dst AS target, CAST(count(DISTINCT m.src) AS BIGINT) AS linking_pages, CAST(count(*) AS BIGINT) AS mentions
FROM mentions m WHERE m.src <> m.dst AND m.dst NOT IN (SELECT title FROM titles) GROUP BY m.dst"""
PAGE_AUDIT_CTE = """
audit AS (
  SELECT g.title,
         CAST(count(m.src) AS BIGINT) AS mentions,
         CAST(count(*) FILTER (WHERE m.piped) AS BIGINT) AS piped,
         CAST(count(*) FILTER (WHERE m.src = m.dst) AS BIGINT) AS self_links,
         CAST(count(*) FILTER (WHERE m.src <> m.dst AND m.dst NOT IN (SELECT title FROM titles)) AS BIGINT) AS red_links,
         CAST(any_value(len(g.links)) AS BIGINT) AS clean_links
  FROM graph g LEFT JOIN mentions m ON m.src = g.title GROUP BY g.title)
"""
PAGE_LINK_AUDIT = f"WITH {DUMP_CTES}, {PAGE_AUDIT_CTE} SELECT * FROM audit"
SUMMARY_SELECT = """
SELECT CAST(count(*) AS BIGINT) AS pages,
       CAST(coalesce(sum(mentions), 0) AS BIGINT) AS mentions,
       CAST(coalesce(sum(piped), 0) AS BIGINT) AS piped,
       CAST(coalesce(sum(self_links), 0) AS BIGINT) AS self_links,
       CAST(coalesce(sum(red_links), 0) AS BIGINT) AS red_links,
       CAST(coalesce(sum(clean_links), 0) AS BIGINT) AS clean_edges,
       CAST(count(*) FILTER (WHERE clean_links = 0) AS BIGINT) AS sink_pages,
       (SELECT CAST(count(*) AS BIGINT) FROM ins WHERE in_links = 0) AS orphan_pages,
       (SELECT CAST(coalesce(max(in_links), 0) AS BIGINT) FROM ins) AS max_in_degree
FROM audit"""
LINK_GRAPH_SUMMARY = f"WITH {DUMP_CTES}, {PAGE_AUDIT_CTE} {SUMMARY_SELECT}"
MERGED_TITLE_REPORT = f"""WITH {DUMP_CTES}
SELECT title, CAST(count(DISTINCT record) AS BIGINT) AS blocks, CAST(count(DISTINCT raw_title) AS BIGINT) AS spellings
FROM pages GROUP BY title HAVING count(DISTINCT record) > 1"""
WRITE_EDGE_LIST = f"""WITH {DUMP_CTES}
SELECT src || chr(9) || dst AS line FROM edges UNION ALL SELECT title || chr(9) || '@@' AS line FROM titles"""
WRITE_ADJACENCY = f"WITH {DUMP_CTES} SELECT title || chr(9) || array_to_string(links, chr(9)) AS line FROM graph"
VALIDATE_DUMP_RECORDS = f"""WITH {DUMP_CTES},
last_close AS (SELECT dump_file, max(i) AS i FROM placed WHERE contains(seg, '</page>') GROUP BY dump_file),
cut AS (
  SELECT p.dump_file, CAST(p.byte_offset AS BIGINT) AS byte_offset
  FROM placed p LEFT JOIN last_close c USING (dump_file)
  WHERE p.i > 1 AND NOT contains(p.seg, '</page>') AND (c.i IS NULL OR c.i < p.i))
SELECT dump_file, byte_offset, 'cut_off' AS problem, CAST(1 AS BIGINT) AS count FROM cut
UNION ALL
SELECT dump_file, byte_offset, 'no_title', CAST(1 AS BIGINT) FROM tagged WHERE ts = 0 OR te = 0 OR te < ts
UNION ALL
SELECT dump_file, byte_offset, 'empty_body', CAST(1 AS BIGINT) FROM pages WHERE body = ''
UNION ALL
SELECT dump_file, byte_offset, 'repeated_chunk', CAST(count(*) AS BIGINT)
FROM wiki_records GROUP BY dump_file, byte_offset HAVING count(*) > 1"""
DUMP_RANK_CTES = f"""{DUMP_CTES},
nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM graph),
{rank_steps(kept="graph")}"""
RANK_DUMP = f"WITH {DUMP_RANK_CTES} {_report()}"

# ------------------------------------------------------------- adjacency

READ_ADJACENCY = f"WITH {ADJACENCY_CTES} SELECT title, links FROM adj"
COUNT_NODES = "SELECT CAST(count(*) AS BIGINT) AS n FROM adjacency_lines"
ONE_ROW_PER_TITLE = f"WITH {ADJACENCY_CTES} SELECT title, links FROM kept"
OUT_DEGREES = f"WITH {ADJACENCY_CTES} SELECT title AS src, unnest(links) AS dst, CAST(len(links) AS BIGINT) AS out_degree FROM kept"
INIT_RANKS = f"WITH {ADJACENCY_CTES} SELECT title, 1.0e0 / nn.n AS rank FROM kept, nn"
SCATTER_VOTES = f"""WITH {ADJACENCY_CTES}
SELECT src, dst, (1.0e0 / nn.n) / deg AS vote
FROM (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM kept) e, nn"""
SUM_VOTES = f"""WITH {ADJACENCY_CTES}
SELECT dst, sum((1.0e0 / nn.n) / deg) AS votes
FROM (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM kept) e, nn GROUP BY dst"""
GATHER_VOTES = f"""WITH {ADJACENCY_CTES},
v AS (SELECT dst, sum((1.0e0 / nn.n) / deg) AS votes
      FROM (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM kept) e, nn GROUP BY dst)
SELECT k.title, coalesce(v.votes, 0.0e0) AS votes FROM kept k LEFT JOIN v ON v.dst = k.title"""
ADJ_RANK_CTES = f"{ADJACENCY_CTES}, {rank_steps()}"
PAGERANK = f"WITH {ADJ_RANK_CTES} {_all_ranks((1, 8))}"
RANK_REPORT = f"WITH {ADJ_RANK_CTES} {_report()}"
RANK_HISTORY = f"WITH {ADJ_RANK_CTES} {_all_ranks(range(9))}"
RANK_MASS_BY_ITERATION = f"""WITH {ADJ_RANK_CTES}
SELECT iteration, sum(rank) AS total_rank FROM ({_all_ranks(range(9))}) GROUP BY iteration"""
TOP_RANKED_PAGES = f"""WITH {ADJ_RANK_CTES}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS BIGINT) AS position, title, rank
FROM r8 ORDER BY rank DESC, title LIMIT 100"""
REPORT_MEMBERSHIP_CHANGES = f"""WITH {ADJ_RANK_CTES}
SELECT a.title, CASE WHEN b.rank > 5.0e0 / nn.n THEN 'entered' ELSE 'left' END AS change,
       a.rank AS rank_1, b.rank AS rank_8
FROM r1 a JOIN r8 b USING (title), nn
WHERE (a.rank > 5.0e0 / nn.n) <> (b.rank > 5.0e0 / nn.n)"""
RANK_REPORT_WITH_PARAMETERS = f"""WITH {ADJACENCY_CTES}, {rank_steps(20, damping="0.85e0", base="0.15e0")}
{_report((5, 20), factor="10.0e0")}"""
PAGERANK_WITH_SINK_REDISTRIBUTION = "WITH " + ADJACENCY_CTES + ",\n" + ",\n".join(
    [
        "rent AS (SELECT title AS src, unnest(links) AS dst, len(links) AS deg FROM kept)",
        "sinks AS (SELECT title FROM kept WHERE len(links) = 0)",
        "r0 AS (SELECT k.title, 1.0e0 / c.n AS rank FROM kept k, nn c)",
    ]
    + [
        f"r{i} AS (SELECT k.title, {BASE} / c.n + {DAMPING} * (coalesce(v.votes, 0.0e0) + "
        f"(SELECT coalesce(sum(rank), 0.0e0) FROM r{i - 1} WHERE title IN (SELECT title FROM sinks)) / c.n) AS rank "
        f"FROM kept k CROSS JOIN nn c LEFT JOIN (SELECT e.dst, sum(p.rank / e.deg) AS votes "
        f"FROM rent e JOIN r{i - 1} p ON p.title = e.src GROUP BY e.dst) v ON v.dst = k.title)"
        for i in range(1, 9)
    ]
) + "\nSELECT title, rank FROM r8"
WRITE_RANK_STATE = f"""WITH {ADJ_RANK_CTES}
SELECT r1.title, r1.rank,
       r1.title || chr(9) || CAST(r1.rank AS VARCHAR)
         || CASE WHEN len(k.links) > 0 THEN chr(9) || array_to_string(k.links, chr(9)) ELSE '' END AS line
FROM r1 JOIN kept k USING (title)"""
VALIDATE_ADJACENCY_LINES = f"""WITH {ADJACENCY_CTES},
names AS (SELECT DISTINCT title FROM adj),
per_title AS (
  SELECT title,
         count(*) AS lines,
         sum(CASE WHEN suffix(line, chr(9)) THEN 1 ELSE 0 END) AS trailing_tabs,
         sum(len(list_filter(links, lambda x: x = ''))) AS empty_link,
         sum(len(list_filter(links, lambda x: x = title))) AS self_link,
         sum(len(links) - len(list_distinct(links))) AS repeated_link
  FROM adj GROUP BY title),
rep_lines AS (SELECT title, sum(c - 1) AS cnt FROM (SELECT title, line, count(*) AS c FROM adj GROUP BY title, line) GROUP BY title),
unknown AS (
  SELECT title, count(*) AS cnt FROM (SELECT title, unnest(links) AS dst FROM adj) e
  WHERE dst <> '' AND dst NOT IN (SELECT title FROM names) GROUP BY title),
allp AS (
  SELECT title, 'repeated_title' AS problem, CASE WHEN lines > 1 THEN lines ELSE 0 END AS count FROM per_title
  UNION ALL SELECT title, 'trailing_tabs', trailing_tabs FROM per_title
  UNION ALL SELECT title, 'empty_link', empty_link FROM per_title
  UNION ALL SELECT title, 'self_link', self_link FROM per_title
  UNION ALL SELECT title, 'repeated_link', repeated_link FROM per_title
  UNION ALL SELECT title, 'repeated_line', cnt FROM rep_lines
  UNION ALL SELECT title, 'unknown_target', cnt FROM unknown)
SELECT title, problem, CAST(count AS BIGINT) AS count FROM allp WHERE count > 0"""

# ------------------------------------------------------------- edge list

READ_EDGE_LIST = f"WITH {EDGE_CTES} SELECT kind, src, dst FROM rows_"
GROUP_LINKS = f"WITH {EDGE_CTES} SELECT src AS title, list_sort(list(dst)) AS links FROM links_ GROUP BY src"
ATTACH_ALL_PAGES = f"WITH {EDGE_CTES} SELECT title, links FROM attached"
RANK_EDGE_LIST = f"""WITH {EDGE_CTES},
nn AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM attached),
{rank_steps(kept="attached")}
{_report()}"""
VALIDATE_EDGE_LINES = f"""WITH {EDGE_CTES},
dl AS (SELECT src, dst, count(*) AS c FROM links_ GROUP BY src, dst),
p AS (
  SELECT src, dst, 'repeated' AS problem, c FROM dl WHERE c > 1
  UNION ALL SELECT src, dst, 'self_link', c FROM dl WHERE src = dst
  UNION ALL SELECT src, dst, 'undeclared_target', c FROM dl WHERE dst NOT IN (SELECT title FROM vertices)
  UNION ALL SELECT src, dst, 'undeclared_source', c FROM dl WHERE src NOT IN (SELECT title FROM vertices)
  UNION ALL SELECT src, dst, 'space_in_title', c FROM dl WHERE contains(src, ' ') OR contains(dst, ' ')
  UNION ALL SELECT src, '@@', 'repeated_marker', count(*) FROM rows_ WHERE kind = 'vertex' GROUP BY src HAVING count(*) > 1)
SELECT src, dst, problem, CAST(c AS BIGINT) AS count FROM p"""

# ------------------------------------------------------------ saved runs

READ_RANK_STATE = f"WITH {STATE_CTES} SELECT run_id, iteration, title, rank, links FROM states"
FILTER_RANKS = f"""WITH {DISTINCT_STATE_CTES}
SELECT s.run_id, s.iteration, s.title, s.rank FROM states s JOIN sizes z USING (run_id) WHERE s.rank > 5.0e0 / z.n"""
REPORT_SAVED_ITERATIONS = f"""WITH {DISTINCT_STATE_CTES}
SELECT s.run_id, s.iteration, s.title, s.rank
FROM states s JOIN complete c USING (run_id, iteration)
WHERE s.iteration IN (1, 8) AND s.rank > 5.0e0 / c.n"""
SORT_RANKS = f"""WITH {DISTINCT_STATE_CTES}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY rank DESC, title) AS BIGINT) AS position, title, rank
FROM last_states"""
PAGERANK_STEP = f"""WITH {DISTINCT_STATE_CTES},
e AS (SELECT run_id, title AS src, unnest(links) AS dst, len(links) AS deg, rank FROM last_states),
v AS (SELECT run_id, dst, sum(rank / deg) AS votes FROM e GROUP BY run_id, dst)
SELECT l.run_id, CAST(l.k + 1 AS INTEGER) AS iteration, l.title,
       {BASE} / l.n + {DAMPING} * coalesce(v.votes, 0.0e0) AS rank
FROM last_states l LEFT JOIN v ON v.run_id = l.run_id AND v.dst = l.title"""


def _resume_steps(iterations: int = 8) -> str:
    parts = [
        "ent AS (SELECT run_id, title AS src, unnest(links) AS dst, len(links) AS deg FROM last_states)",
        "s0 AS (SELECT run_id, title, rank, k, n FROM last_states)",
    ]
    for j in range(1, iterations + 1):
        parts.append(
            f"s{j} AS (SELECT p.run_id, p.title, CASE WHEN p.k < {j} THEN {BASE} / p.n + {DAMPING} * "
            f"coalesce(v.votes, 0.0e0) ELSE p.rank END AS rank, p.k, p.n FROM s{j - 1} p LEFT JOIN "
            f"(SELECT e.run_id, e.dst, sum(q.rank / e.deg) AS votes FROM ent e JOIN s{j - 1} q "
            f"ON q.run_id = e.run_id AND q.title = e.src GROUP BY e.run_id, e.dst) v "
            f"ON v.run_id = p.run_id AND v.dst = p.title)"
        )
    return ",\n".join(parts)


RESUME_RANK_REPORT = f"""WITH {DISTINCT_STATE_CTES},
{_resume_steps()}
SELECT run_id, title, rank FROM s8 WHERE rank > 5.0e0 / n"""
VALIDATE_RANK_STATES = f"""WITH {STATE_CTES}
SELECT c.run_id, c.iteration, CAST(c.lines AS BIGINT) AS lines, CAST(coalesce(z.n, 0) AS BIGINT) AS expected,
       c.lines = coalesce(z.n, 0) AS complete, t.total_rank, CAST(t.bad AS BIGINT) AS bad_ranks
FROM counts c LEFT JOIN sizes z USING (run_id)
JOIN (SELECT run_id, iteration, sum(rank) AS total_rank,
             count(*) FILTER (WHERE rank IS NULL OR isnan(rank) OR rank <= 0 OR isinf(rank)) AS bad
      FROM states GROUP BY run_id, iteration) t USING (run_id, iteration)"""


def statements() -> dict[str, str]:
    """Reference statement of each job, by job name."""
    return {
        "read_tagged_records": READ_TAGGED_RECORDS,
        "extract_titles": EXTRACT_TITLES,
        "extract_bodies": EXTRACT_BODIES,
        "extract_links": EXTRACT_LINKS,
        "link_targets": LINK_TARGETS,
        "normalize_titles": NORMALIZE_TITLES,
        "drop_self_links": DROP_SELF_LINKS,
        "remove_red_links": REMOVE_RED_LINKS,
        "distinct_links": DISTINCT_LINKS,
        "distinct_pages": DISTINCT_PAGES,
        "build_link_graph": BUILD_LINK_GRAPH,
        "in_degrees": IN_DEGREES,
        "degree_distribution": DEGREE_DISTRIBUTION,
        "orphan_pages": ORPHAN_PAGES,
        "sink_pages": SINK_PAGES,
        "top_linked_pages": TOP_LINKED_PAGES,
        "reciprocal_links": RECIPROCAL_LINKS,
        "wanted_pages": WANTED_PAGES,
        "page_link_audit": PAGE_LINK_AUDIT,
        "link_graph_summary": LINK_GRAPH_SUMMARY,
        "merged_title_report": MERGED_TITLE_REPORT,
        "write_edge_list": WRITE_EDGE_LIST,
        "write_adjacency": WRITE_ADJACENCY,
        "validate_dump_records": VALIDATE_DUMP_RECORDS,
        "rank_dump": RANK_DUMP,
        "read_adjacency": READ_ADJACENCY,
        "count_nodes": COUNT_NODES,
        "one_row_per_title": ONE_ROW_PER_TITLE,
        "out_degrees": OUT_DEGREES,
        "init_ranks": INIT_RANKS,
        "scatter_votes": SCATTER_VOTES,
        "sum_votes": SUM_VOTES,
        "gather_votes": GATHER_VOTES,
        "pagerank": PAGERANK,
        "rank_report": RANK_REPORT,
        "rank_history": RANK_HISTORY,
        "rank_mass_by_iteration": RANK_MASS_BY_ITERATION,
        "top_ranked_pages": TOP_RANKED_PAGES,
        "report_membership_changes": REPORT_MEMBERSHIP_CHANGES,
        "rank_report_with_parameters": RANK_REPORT_WITH_PARAMETERS,
        "pagerank_with_sink_redistribution": PAGERANK_WITH_SINK_REDISTRIBUTION,
        "validate_adjacency_lines": VALIDATE_ADJACENCY_LINES,
        "read_edge_list": READ_EDGE_LIST,
        "group_links": GROUP_LINKS,
        "attach_all_pages": ATTACH_ALL_PAGES,
        "rank_edge_list": RANK_EDGE_LIST,
        "validate_edge_lines": VALIDATE_EDGE_LINES,
        "read_rank_state": READ_RANK_STATE,
        "filter_ranks": FILTER_RANKS,
        "report_saved_iterations": REPORT_SAVED_ITERATIONS,
        "sort_ranks": SORT_RANKS,
        "pagerank_step": PAGERANK_STEP,
        "resume_rank_report": RESUME_RANK_REPORT,
        "validate_rank_states": VALIDATE_RANK_STATES,
        "stream_build_link_graph": BUILD_LINK_GRAPH,
        "stream_in_link_counts": IN_DEGREES,
        "stream_wanted_pages": WANTED_PAGES,
    }
