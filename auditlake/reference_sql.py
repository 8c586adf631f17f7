"""Reference SQL for the jobs, in DuckDB's dialect, over the source tables as views.

Each statement states what a job returns in the plainest relational form
(correlated lookups, brute-force day grids, recursive CTEs), independent of
the Spark plan; the test suite runs both on the same tables and compares.  The
statement for the job ``change_log`` is ``CHANGE_LOG``, and so on.  Parameters are the jobs' defaults (see ``auditlake.jobs``).
"""

AS_OF = "DATE '2024-12-31'"
CUTOFF = "TIMESTAMP '2024-12-31 00:00:00'"
SNAP_FIRST, SNAP_LAST = "DATE '2024-06-01'", "DATE '2024-06-11'"
INSTANT = "TIMESTAMP '2024-06-01 12:00:00'"
UNTIL = "TIMESTAMP '2025-01-01 00:00:00'"


def _int(x: str) -> str:
    """Text holding a decimal integer (white space around allowed) as BIGINT, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[ \\t\\n\\f\\r]*[+-]?[0-9]+[ \\t\\n\\f\\r]*') "
            f"THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(12) || chr(13)) AS BIGINT) END)")


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def _ceil_day(ts: str) -> str:
    return f"(CASE WHEN {ts} = CAST(CAST({ts} AS DATE) AS TIMESTAMP) THEN CAST({ts} AS DATE) ELSE CAST({ts} AS DATE) + 1 END)"


_NAME = "(CASE WHEN login = '' THEN lastname ELSE login END)"

# Clean views: one copy of each journal and detail; details with their issue journal.
BASE = f"""
j AS (SELECT DISTINCT id, journalized_id, journalized_type, user_id, notes, created_on FROM journals),
ij AS (SELECT id, journalized_id AS issue_id, user_id, notes, created_on FROM j WHERE journalized_type = 'Issue'),
d AS (SELECT DISTINCT journal_id, property, prop_key, old_value, value FROM journal_details),
dj AS (SELECT d.*, ij.issue_id, ij.created_on FROM d JOIN ij ON d.journal_id = ij.id),
res AS (SELECT CAST(min(id) AS VARCHAR) AS rkey FROM custom_fields
        WHERE type = 'IssueCustomField' AND name = 'Resolution'),
un AS (SELECT id, {_NAME} AS name FROM users)
"""

_COLS = ("tracker_id", "project_id", "priority_id", "status_id", "assigned_to_id", "due_date")


def _rewind(legacy: bool = False) -> str:
    """CTE ``rw``: issues with the rewound ids and the initial resolution text."""
    prop = "TRUE" if legacy else "property = 'attr'"
    cf = "TRUE" if legacy else "property = 'cf'"
    firsts = f"""
fr AS (SELECT issue_id, prop_key, old_value FROM (
         SELECT issue_id, prop_key, old_value, row_number() OVER (
           PARTITION BY issue_id, prop_key ORDER BY journal_id, old_value NULLS FIRST) AS rn
         FROM dj WHERE {prop} AND prop_key IN ('tracker_id','project_id','priority_id','status_id',
                                                'assigned_to_id','due_date')) WHERE rn = 1),
rr AS (SELECT issue_id, old_value FROM (
         SELECT issue_id, old_value, row_number() OVER (PARTITION BY issue_id ORDER BY journal_id, old_value) rn
         FROM dj, res WHERE {cf} AND prop_key = res.rkey AND old_value IS NOT NULL AND old_value <> '')
       WHERE rn = 1)"""
    sel = []
    joins = []
    for c in _COLS:
        parse = _date(f"f_{c}.old_value") if c == "due_date" else _int(f"f_{c}.old_value")
        has = f"f_{c}.issue_id IS NOT NULL" + (f" AND f_{c}.old_value IS NOT NULL" if legacy else "")
        sel.append(f"CASE WHEN {has} THEN {parse} ELSE i.{c} END AS {c}")
        joins.append(f"LEFT JOIN fr f_{c} ON f_{c}.issue_id = i.id AND f_{c}.prop_key = '{c}'")
    return firsts + f""",
rw AS (SELECT i.id, i.author_id, i.created_on, {', '.join(sel)}, rr.old_value AS resolution
       FROM issues i {' '.join(joins)} LEFT JOIN rr ON rr.issue_id = i.id)"""


def _closure(name: str, seeds: str) -> str:
    """Recursive CTE ``name`` (id): projects matching ``seeds`` and their descendants."""
    return f"""{name} AS (WITH RECURSIVE c(id) AS (
      SELECT id FROM projects WHERE {seeds}
      UNION SELECT p.id FROM projects p JOIN c ON p.parent_id = c.id)
    SELECT DISTINCT id FROM c)"""


def _scope(include: str | None, exclude: str | None) -> str:
    """CTE ``scope`` (id) for identifier lists given as SQL string literals."""
    inc = _closure("inc", f"list_contains(string_split({include}, ','), identifier)") if include else \
        "inc AS (SELECT id FROM projects)"
    exc = _closure("exc", f"list_contains(string_split({exclude}, ','), identifier)") if exclude else \
        "exc AS (SELECT id FROM projects WHERE FALSE)"
    return f"{inc}, {exc}, scope AS (SELECT id FROM inc EXCEPT SELECT id FROM exc)"


def _export_issues(legacy: bool = False) -> str:
    return f"""WITH {BASE}, {_rewind(legacy)}
SELECT rw.id, t.name AS tracker, p.name AS project, e.name AS priority, s.name AS status,
       rw.resolution, a.name AS author, u.name AS assigned_to, CAST(NULL AS TIMESTAMP) AS start_date,
       CAST(rw.due_date AS TIMESTAMP) AS due_date, CAST(NULL AS DOUBLE) AS estimated_hours, rw.created_on
FROM rw JOIN issues i ON i.id = rw.id
LEFT JOIN trackers t ON t.id = rw.tracker_id LEFT JOIN projects p ON p.id = rw.project_id
LEFT JOIN enumerations e ON e.id = rw.priority_id LEFT JOIN issue_statuses s ON s.id = rw.status_id
LEFT JOIN un a ON a.id = rw.author_id LEFT JOIN un u ON u.id = rw.assigned_to_id
WHERE rw.created_on < {CUTOFF} AND i.project_id IN (SELECT id FROM projects)"""


def _decoded(side: str) -> str:
    """Name for an id key's value on an attr row, by a correlated lookup."""
    v = _int(side)
    return f"""(CASE prop_key
      WHEN 'status_id' THEN (SELECT name FROM issue_statuses WHERE id = {v})
      WHEN 'tracker_id' THEN (SELECT name FROM trackers WHERE id = {v})
      WHEN 'project_id' THEN (SELECT name FROM projects WHERE id = {v})
      WHEN 'priority_id' THEN (SELECT name FROM enumerations WHERE type = 'IssuePriority' AND id = {v})
      WHEN 'assigned_to_id' THEN (SELECT name FROM un WHERE id = {v}) END)"""


def _value(raw: str, legacy: bool = False) -> str:
    return f"""(CASE WHEN property = 'attr' AND prop_key = 'subject' THEN '*Subject not imported*'
      WHEN property = 'attr' AND prop_key = 'description' THEN '*Description not imported*'
      WHEN property = 'attr' AND prop_key IN ('status_id','assigned_to_id','tracker_id','project_id','priority_id')
        THEN {_decoded(raw)}
      ELSE nullif({raw}, '') END)"""


def _export_changes(legacy: bool = False, scope: str = "") -> str:
    res_cond = "prop_key = (SELECT rkey FROM res)" if legacy else \
        "property = 'cf' AND prop_key = (SELECT rkey FROM res)"
    extra = f"AND ij.issue_id IN (SELECT i.id FROM issues i WHERE i.project_id IN (SELECT id FROM scope))" if scope \
        else ""
    return f"""WITH {BASE}{', ' + scope if scope else ''},
rows AS (SELECT ij.id, ij.issue_id, ij.user_id, ij.notes, ij.created_on, d.property, d.prop_key,
                nullif(d.old_value, '') AS old_value, nullif(d.value, '') AS value
         FROM ij LEFT JOIN d ON d.journal_id = ij.id WHERE ij.created_on < {CUTOFF} {extra})
SELECT id, issue_id, (SELECT name FROM un WHERE un.id = rows.user_id) AS "user",
       CASE WHEN notes = '' THEN NULL ELSE '**Text not imported**' END AS notes,
       nullif(property, '') AS property,
       CASE WHEN prop_key IN ('status_id','assigned_to_id','tracker_id','project_id','priority_id')
              THEN left(prop_key, length(prop_key) - 3)
            WHEN {res_cond} THEN 'resolution' ELSE nullif(prop_key, '') END AS prop_key,
       {_value('value')} AS value, {_value('old_value')} AS old_value, created_on
FROM rows"""


def _tracked(changes_sql: str) -> str:
    return f"""SELECT issue_id, prop_key AS attr, id AS journal_id, value, created_on FROM ({changes_sql}) x
    WHERE (property = 'attr' AND prop_key IN ('status','assigned_to','tracker','project','priority'))
       OR (property = 'cf' AND prop_key = 'resolution')"""


def _snapshot(first: str, last: str, legacy: bool = False) -> str:
    """Brute force: every (issue, day) with each attribute looked up among visible changes."""
    attrs = ("tracker", "project", "priority", "status", "assigned_to", "resolution")
    pick = []
    for a in attrs:
        if legacy:
            pick.append(f"""CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.issue_id = g.id AND ch.attr = '{a}'
                                   AND ch.created_on <= CAST(g.date AS TIMESTAMP))
                THEN coalesce((SELECT value FROM ch WHERE ch.issue_id = g.id AND ch.attr = '{a}'
                      AND ch.created_on <= CAST({last} AS TIMESTAMP)
                      ORDER BY journal_id DESC, value DESC NULLS LAST LIMIT 1), g.{a}) ELSE g.{a} END AS {a},
              CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.issue_id = g.id AND ch.attr = '{a}'
                                   AND ch.created_on <= CAST(g.date AS TIMESTAMP))
                THEN (SELECT created_on FROM ch WHERE ch.issue_id = g.id AND ch.attr = '{a}'
                      AND ch.created_on <= CAST({last} AS TIMESTAMP)
                      ORDER BY journal_id DESC, value DESC NULLS LAST LIMIT 1) END AS {a}_t""")
        else:
            pick.append(f"""CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.issue_id = g.id AND ch.attr = '{a}'
                                   AND ch.created_on <= CAST(g.date AS TIMESTAMP))
                THEN (SELECT value FROM ch WHERE ch.issue_id = g.id AND ch.attr = '{a}'
                      AND ch.created_on <= CAST(g.date AS TIMESTAMP)
                      ORDER BY journal_id DESC, value DESC NULLS LAST LIMIT 1) ELSE g.{a} END AS {a},
              (SELECT created_on FROM ch WHERE ch.issue_id = g.id AND ch.attr = '{a}'
                      AND ch.created_on <= CAST(g.date AS TIMESTAMP)
                      ORDER BY journal_id DESC, value DESC NULLS LAST LIMIT 1) AS {a}_t""")
    upd = "greatest(created_on, " + ", ".join(f"coalesce({a}_t, created_on)" for a in attrs) + ")"
    return f"""WITH iss AS ({_export_issues()}),
ch AS ({_tracked(_export_changes())}),
days AS (SELECT CAST(unnest(generate_series({first}, {last}, INTERVAL 1 DAY)) AS DATE) AS date),
g AS (SELECT iss.*, days.date FROM iss JOIN days ON iss.created_on <= CAST(days.date AS TIMESTAMP)),
s AS (SELECT g.id, g.date, g.created_on, {', '.join(pick)} FROM g)
SELECT id, date, {', '.join(attrs)}, created_on, {upd} AS updated_on FROM s"""


def _asof_ids(key_list: str) -> str:
    """CTEs for day-grid reports: ``grid`` (issue, date) with as-of status, project,
    assignee and due date parsed from attr details, else the rewound values."""
    def asof(key, parse):
        return f"""coalesce((SELECT {{'v': {parse('value')}}} FROM dj WHERE dj.issue_id = g.id AND dj.property = 'attr'
                     AND dj.prop_key = '{key}' AND dj.created_on <= CAST(g.date AS TIMESTAMP)
                     ORDER BY dj.journal_id DESC, dj.value DESC NULLS LAST LIMIT 1), {{'v': g.{key}}}).v AS {key}"""
    return f"""WITH {BASE}, {_rewind()},
days AS (SELECT CAST(unnest(generate_series((SELECT min(CAST(created_on AS DATE)) FROM issues),
                 {AS_OF} - 1, INTERVAL 1 DAY)) AS DATE) AS date),
g AS (SELECT rw.*, days.date FROM rw JOIN days ON rw.created_on <= CAST(days.date AS TIMESTAMP)),
grid AS (SELECT g.id, g.date, g.created_on, {asof('status_id', _int)}, {asof('project_id', _int)},
                {asof('assigned_to_id', _int)}, {asof('due_date', _date)} FROM g),
opn AS (SELECT grid.* FROM grid WHERE coalesce((SELECT is_closed FROM issue_statuses s
          WHERE s.id = grid.status_id), FALSE) = FALSE)"""


_DEPTHS = """depth AS (WITH RECURSIVE walk(id, cur, steps) AS (
      SELECT id, id, 0 FROM projects
      UNION ALL
      SELECT w.id, p.parent_id, w.steps + 1 FROM walk w JOIN projects p ON p.id = w.cur
      WHERE p.parent_id IN (SELECT id FROM projects) AND w.steps < (SELECT count(*) FROM projects))
    SELECT p.id, r.cur AS root_id, r.steps AS depth FROM projects p LEFT JOIN (
      SELECT w.id, w.cur, w.steps FROM walk w JOIN projects q ON q.id = w.cur
      WHERE q.parent_id IS NULL OR q.parent_id NOT IN (SELECT id FROM projects)) r ON r.id = p.id)"""


CHANGE_LOG = f"""WITH {BASE}
SELECT ij.id, ij.issue_id, ij.user_id, ij.notes, nullif(d.property, '') AS property, nullif(d.prop_key, '') AS prop_key,
       nullif(d.old_value, '') AS old_value, nullif(d.value, '') AS value, ij.created_on
FROM ij LEFT JOIN d ON d.journal_id = ij.id"""

NEW_JOURNALS = f"""WITH {BASE}
SELECT id, issue_id, user_id, created_on FROM ij WHERE id > 0 AND created_on < {CUTOFF}"""

DECODED_CHANGE_VALUES = f"""WITH {BASE}
SELECT journal_id, prop_key, old_value, value, {_decoded('old_value')} AS old_name, {_decoded('value')} AS new_name
FROM d WHERE property = 'attr' AND prop_key IN ('status_id','assigned_to_id','tracker_id','project_id','priority_id')"""

ISSUE_INITIAL_STATE = f"""WITH {BASE}, {_rewind()}
SELECT id, tracker_id, project_id, priority_id, status_id, assigned_to_id, due_date, resolution FROM rw"""

LABELLED_ISSUES = f"""WITH {BASE}
SELECT i.id, t.name AS tracker, p.name AS project, e.name AS priority, s.name AS status, s.is_closed,
       a.name AS author, u.name AS assigned_to, i.due_date, i.created_on
FROM issues i LEFT JOIN trackers t ON t.id = i.tracker_id LEFT JOIN projects p ON p.id = i.project_id
LEFT JOIN enumerations e ON e.id = i.priority_id LEFT JOIN issue_statuses s ON s.id = i.status_id
LEFT JOIN un a ON a.id = i.author_id LEFT JOIN un u ON u.id = i.assigned_to_id"""

EXPORT_ISSUES = _export_issues()

EXPORT_ISSUES_COMPAT = _export_issues(legacy=True)

EXPORT_CHANGES = _export_changes()

EXPORT_CHANGES_COMPAT = _export_changes(legacy=True)

EXPORT_CHANGES_IN_SCOPE = _export_changes(scope=_scope(None, "'service-desk'"))

DAILY_SNAPSHOT = _snapshot(SNAP_FIRST, SNAP_LAST)

DAILY_SNAPSHOT_COMPAT = _snapshot(SNAP_FIRST, SNAP_LAST, legacy=True)

PROJECT_CLOSURE = f"""WITH {_closure('c', "list_contains(string_split('service-desk', ','), identifier)")}
SELECT id, identifier FROM projects WHERE id IN (SELECT id FROM c)"""

PROJECT_SCOPE = f"""WITH {_scope(None, "'service-desk'")}
SELECT id, identifier FROM projects WHERE id IN (SELECT id FROM scope)"""

ISSUES_IN_SCOPE = f"""WITH {_scope(None, "'service-desk'")}
SELECT id, project_id FROM issues WHERE project_id IN (SELECT id FROM scope)"""

PROJECT_DEPTHS = f"""WITH {_DEPTHS}
SELECT id, root_id, CAST(depth AS BIGINT) AS depth, root_id IS NULL AS in_cycle FROM depth"""

BASE64_ENCODE_DETAILS = """SELECT DISTINCT journal_id, property, prop_key,
       CASE WHEN old_value IS NULL THEN NULL ELSE to_base64(encode(old_value)) END AS old_b64,
       CASE WHEN value IS NULL THEN NULL ELSE to_base64(encode(value)) END AS value_b64
FROM journal_details"""

ACTIVITY_HOUR_OF_WEEK = f"""WITH {BASE}
SELECT CAST(isodow(created_on) AS INTEGER) AS dow, CAST(hour(created_on) AS INTEGER) AS hour,
       count(*) AS journals, count(DISTINCT user_id) AS users FROM ij GROUP BY 1, 2"""

TOP_ACTIVE_ISSUES = f"""WITH {BASE}, c AS (SELECT issue_id, count(*) AS journals FROM ij GROUP BY 1)
SELECT issue_id, journals, rank FROM (
  SELECT issue_id, journals, row_number() OVER (ORDER BY journals DESC, issue_id) AS rank FROM c) WHERE rank <= 100"""

APPROX_HEAVY_HITTER_ISSUES = f"""WITH {BASE}, c AS (SELECT issue_id, count(*) AS journals FROM ij GROUP BY 1)
SELECT issue_id, CAST(journals AS DOUBLE) AS journals FROM c
WHERE journals >= 0.01 * (SELECT count(*) FROM ij)"""

TOP_CONTRIBUTORS_PER_PROJECT = f"""WITH {BASE},
c AS (SELECT i.project_id, ij.user_id, count(*) AS journals FROM ij JOIN issues i ON i.id = ij.issue_id GROUP BY 1, 2)
SELECT project_id, user_id, journals, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY journals DESC, user_id) AS rank FROM c)
WHERE rank <= 3"""

WEEKLY_COMMENT_VOLUME = f"""WITH {BASE}
SELECT CAST(date_trunc('week', created_on) AS DATE) AS week, count(*) AS comments,
       CAST(sum(length(notes)) AS BIGINT) AS note_chars, count(DISTINCT user_id) AS authors
FROM ij WHERE regexp_matches(notes, '[^ \\t\\n\\r\\f\\v]') GROUP BY 1"""

FIRST_RESPONSE_TIME = f"""WITH {BASE},
r AS (SELECT ij.*, i.created_on AS issue_created, row_number() OVER (PARTITION BY ij.issue_id
        ORDER BY ij.created_on, ij.id) AS rn
      FROM ij JOIN issues i ON i.id = ij.issue_id
      WHERE ij.user_id <> i.author_id AND regexp_matches(ij.notes, '[^ \\t\\n\\r\\f\\v]'))
SELECT issue_id, user_id AS responder_id, created_on AS responded_at,
       CAST(floor(epoch_us(created_on - issue_created) / 1000000) AS BIGINT) AS seconds
FROM r WHERE rn = 1"""

CHANGE_KEY_FREQUENCY = f"""WITH {BASE}
SELECT property, CASE WHEN property = 'attachment' THEN NULL ELSE prop_key END AS prop_key,
       count(*) AS changes, count(DISTINCT issue_id) AS issues FROM dj GROUP BY 1, 2"""

USER_DAILY_ACTIVITY = f"""WITH {BASE}
SELECT j.user_id, CAST(j.created_on AS DATE) AS date, (SELECT name FROM un WHERE un.id = j.user_id) AS user_name,
       count(*) AS journals, CAST(coalesce(sum((SELECT count(*) FROM d WHERE d.journal_id = j.id)), 0) AS BIGINT) AS details,
       count(DISTINCT CASE WHEN j.journalized_type = 'Issue' THEN j.journalized_id END) AS issues
FROM j GROUP BY 1, 2"""

PROJECT_DAILY_ACTIVITY = f"""WITH {BASE}, {_DEPTHS}
SELECT CAST(ij.created_on AS DATE) AS date, depth.root_id AS root_project_id, count(*) AS journals,
       CAST(coalesce(sum((SELECT count(*) FROM d WHERE d.journal_id = ij.id)), 0) AS BIGINT) AS details,
       count(DISTINCT ij.user_id) AS users, count(DISTINCT ij.issue_id) AS issues
FROM ij JOIN issues i ON i.id = ij.issue_id LEFT JOIN depth ON depth.id = i.project_id GROUP BY 1, 2"""

STATUS_TRANSITION_COUNTS = f"""WITH {BASE}
SELECT so.name AS from_status, sn.name AS to_status, count(*) AS transitions, count(DISTINCT dj.issue_id) AS issues
FROM dj JOIN issue_statuses so ON so.id = {_int('dj.old_value')} JOIN issue_statuses sn ON sn.id = {_int('dj.value')}
WHERE dj.property = 'attr' AND dj.prop_key = 'status_id' GROUP BY 1, 2"""

MONTHLY_CREATED_CLOSED = f"""WITH {BASE},
cr AS (SELECT CAST(date_trunc('month', created_on) AS DATE) AS month, count(*) AS n FROM issues GROUP BY 1),
cl AS (SELECT CAST(date_trunc('month', dj.created_on) AS DATE) AS month, count(*) AS n
       FROM dj JOIN issue_statuses so ON so.id = {_int('dj.old_value')} JOIN issue_statuses sn ON sn.id = {_int('dj.value')}
       WHERE dj.property = 'attr' AND dj.prop_key = 'status_id' AND sn.is_closed AND NOT so.is_closed GROUP BY 1)
SELECT coalesce(cr.month, cl.month) AS month, coalesce(cr.n, 0) AS created, coalesce(cl.n, 0) AS closed
FROM cr FULL JOIN cl ON cr.month = cl.month"""

PRIORITY_ESCALATIONS = f"""WITH {BASE}
SELECT CAST(date_trunc('month', dj.created_on) AS DATE) AS month,
       count(*) FILTER (WHERE en.position > eo.position) AS escalations,
       count(*) FILTER (WHERE en.position < eo.position) AS deescalations
FROM dj JOIN enumerations eo ON eo.type = 'IssuePriority' AND eo.id = {_int('dj.old_value')}
JOIN enumerations en ON en.type = 'IssuePriority' AND en.id = {_int('dj.value')}
WHERE dj.property = 'attr' AND dj.prop_key = 'priority_id' GROUP BY 1"""

DUE_DATE_SLIPS = f"""WITH {BASE},
s AS (SELECT issue_id, {_date('old_value')} AS o, {_date('value')} AS n FROM dj
      WHERE property = 'attr' AND prop_key = 'due_date')
SELECT issue_id, count(*) AS slips, CAST(sum(n - o) AS BIGINT) AS days_slipped FROM s WHERE n > o GROUP BY 1"""

REASSIGNMENT_COUNTS = f"""WITH {BASE}, {_rewind()},
a AS (SELECT issue_id, {_int('value')} AS who FROM dj WHERE property = 'attr' AND prop_key = 'assigned_to_id')
SELECT i.id AS issue_id, (SELECT count(*) FROM a WHERE a.issue_id = i.id) AS changes,
       (SELECT count(DISTINCT w) FROM (SELECT who AS w FROM a WHERE a.issue_id = i.id
                                       UNION ALL SELECT rw.assigned_to_id FROM rw WHERE rw.id = i.id) x) AS assignees
FROM issues i"""

ASSIGNEE_HANDOFFS = f"""WITH {BASE},
h AS (SELECT issue_id, {_int('old_value')} AS f, {_int('value')} AS t FROM dj
      WHERE property = 'attr' AND prop_key = 'assigned_to_id')
SELECT f AS from_user_id, t AS to_user_id, count(*) AS handoffs, count(DISTINCT issue_id) AS issues
FROM h WHERE f <> t GROUP BY 1, 2"""

RESOLUTION_MIX_BY_TRACKER = f"""WITH {BASE},
cur AS (SELECT issue_id, nullif(value, '') AS resolution FROM (
          SELECT issue_id, value, row_number() OVER (PARTITION BY issue_id ORDER BY journal_id DESC,
                 value DESC NULLS LAST) AS rn FROM dj WHERE property = 'cf' AND prop_key = (SELECT rkey FROM res))
        WHERE rn = 1)
SELECT t.name AS tracker, cur.resolution, count(*) AS issues
FROM issues i LEFT JOIN cur ON cur.issue_id = i.id LEFT JOIN trackers t ON t.id = i.tracker_id GROUP BY 1, 2"""

STALE_OPEN_ISSUES = f"""WITH {BASE},
c AS (SELECT i.id, i.created_on, greatest(coalesce((SELECT max(created_on) FROM ij WHERE ij.issue_id = i.id
                AND ij.created_on < {CUTOFF}), i.created_on), i.created_on) AS last_activity
      FROM issues i WHERE i.created_on < {CUTOFF}
        AND coalesce((SELECT is_closed FROM issue_statuses s WHERE s.id = i.status_id), FALSE) = FALSE)
SELECT id AS issue_id, last_activity,
       CAST(floor(epoch_us({CUTOFF} - last_activity) / 86400000000) AS BIGINT) AS idle_days_actual
FROM c WHERE last_activity < {CUTOFF} - INTERVAL 90 DAY"""

PROJECT_MOVES = f"""WITH {BASE}, {_DEPTHS},
m AS (SELECT journal_id, issue_id, created_on, {_int('old_value')} AS f, {_int('value')} AS t FROM dj
      WHERE property = 'attr' AND prop_key = 'project_id')
SELECT journal_id, issue_id, created_on AS moved_at, f AS from_project_id, t AS to_project_id,
       CASE WHEN df.root_id IS NOT NULL AND dt.root_id IS NOT NULL THEN df.root_id = dt.root_id END AS same_root
FROM m LEFT JOIN depth df ON df.id = m.f LEFT JOIN depth dt ON dt.id = m.t WHERE f <> t"""

PROJECT_ROLLUP_COUNTS = """WITH RECURSIVE below(top, id) AS (
    SELECT id, id FROM projects
    UNION SELECT b.top, p.id FROM below b JOIN projects p ON p.parent_id = b.id)
SELECT p.id AS project_id,
       (SELECT count(*) FROM issues i WHERE i.project_id IN (SELECT id FROM below WHERE top = p.id)) AS issues,
       (SELECT count(*) FROM issues i WHERE i.project_id IN (SELECT id FROM below WHERE top = p.id)
          AND coalesce((SELECT is_closed FROM issue_statuses s WHERE s.id = i.status_id), FALSE) = FALSE) AS open_issues
FROM projects p"""

REOPENED_ISSUES = f"""WITH {BASE}
SELECT dj.issue_id, count(*) AS reopens, max(dj.created_on) AS last_reopened_at
FROM dj JOIN issue_statuses so ON so.id = {_int('dj.old_value')} JOIN issue_statuses sn ON sn.id = {_int('dj.value')}
WHERE dj.property = 'attr' AND dj.prop_key = 'status_id' AND so.is_closed AND NOT sn.is_closed GROUP BY 1"""

REPLAY_CONSISTENCY = f"""WITH {BASE}, {_rewind()},
lst AS (SELECT issue_id, prop_key, value FROM (SELECT issue_id, prop_key, value, row_number() OVER (
          PARTITION BY issue_id, prop_key ORDER BY journal_id DESC, value DESC NULLS LAST) rn
        FROM dj WHERE property = 'attr') WHERE rn = 1),
cmp AS ({' UNION ALL '.join(
        f"SELECT i.id AS issue_id, '{c}' AS attribute, "
        f"CAST(CASE WHEN l.issue_id IS NOT NULL THEN {(_date if c == 'due_date' else _int)('l.value')} ELSE rw.{c} END AS VARCHAR) AS replayed, "
        f"CAST(i.{c} AS VARCHAR) AS current FROM issues i JOIN rw ON rw.id = i.id "
        f"LEFT JOIN lst l ON l.issue_id = i.id AND l.prop_key = '{c}'" for c in _COLS)})
SELECT * FROM cmp WHERE replayed IS DISTINCT FROM current"""

DEDUP_AUDIT_EXTRACT = """SELECT DISTINCT id, journalized_id, journalized_type, user_id, notes, created_on FROM journals"""


def _timeline(until: str | None) -> str:
    """CTE ``seg``: status segments per issue (initial status, then one change per journal)."""
    lim_i = f"WHERE created_on < {until}" if until else ""
    lim_c = f"AND created_on < {until}" if until else ""
    end = until if until else "CAST(NULL AS TIMESTAMP)"
    return f"""iss AS (SELECT id, created_on, status_id FROM rw {lim_i}),
sc AS (SELECT issue_id, journal_id, created_on, max(value) AS value FROM dj
       WHERE property = 'attr' AND prop_key = 'status_id' {lim_c} GROUP BY 1, 2, 3),
ev AS (SELECT iss.id AS issue_id, 0 AS kind, iss.created_on AS created_on, CAST(NULL AS BIGINT) AS journal_id,
              iss.created_on AS eff, iss.status_id AS st FROM iss
       UNION ALL
       SELECT sc.issue_id, 1, sc.created_on, sc.journal_id, greatest(sc.created_on, iss.created_on), {_int('sc.value')}
       FROM sc JOIN iss ON iss.id = sc.issue_id),
seg AS (SELECT ev.*, coalesce(lead(eff) OVER w, {end}) AS fin,
               lag(st) OVER w AS prev_st, row_number() OVER w AS pos
        FROM ev WINDOW w AS (PARTITION BY issue_id ORDER BY kind, created_on, journal_id))"""


# Stays (issue_id, st, eff, fin) in one status: periods with a duration, adjoining equals joined.
_STAYS = """held AS (SELECT issue_id, st, eff, row_number() OVER v AS nth, lag(st) OVER v AS before
         FROM seg WHERE fin > eff WINDOW v AS (PARTITION BY issue_id ORDER BY eff)),
stays AS (SELECT issue_id, st, eff FROM held WHERE nth = 1 OR st IS DISTINCT FROM before)"""


def _closed(x: str) -> str:
    return f"coalesce((SELECT is_closed FROM issue_statuses s WHERE s.id = {x}), FALSE)"


def _grid_asof(grid: str, changes: str, keys: list[str], init: dict[str, str]) -> str:
    """As-of value per (id, date) of ``grid`` for each key among ``changes`` (issue_id, attr,
    journal_id, value, created_on): highest journal id, then greatest value, NULL lowest."""
    parts = []
    for k in keys:
        parts.append(f"""a_{k} AS (SELECT g.id, g.date, arg_max_null(c.value, {{'j': c.journal_id, 'n': c.value IS NOT NULL,
                 'v': coalesce(c.value, '')}}) AS v, arg_max_null(c.created_on, {{'j': c.journal_id,
                 'n': c.value IS NOT NULL, 'v': coalesce(c.value, '')}}) AS t, TRUE AS hit
               FROM {grid} g JOIN {changes} c ON c.issue_id = g.id AND c.attr = '{k}'
                 AND c.created_on <= CAST(g.date AS TIMESTAMP) GROUP BY g.id, g.date)""")
    sel = ", ".join(f"CASE WHEN a_{k}.hit THEN a_{k}.v ELSE {init[k]} END AS {k}, "
                    f"CASE WHEN a_{k}.hit THEN a_{k}.t END AS {k}_t" for k in keys)
    joins = " ".join(f"LEFT JOIN a_{k} ON a_{k}.id = g.id AND a_{k}.date = g.date" for k in keys)
    return ", ".join(parts) + f", asv AS (SELECT g.id, g.date, g.created_on, {sel} FROM {grid} g {joins})"


def _id_grid() -> str:
    """WITH-body producing ``asof`` over (issue, day) with status, project, assignee, due date ids."""
    keys = ["status_id", "project_id", "assigned_to_id", "due_date", "tracker_id"]
    init = {k: f"CAST(g.i_{k} AS VARCHAR)" for k in keys}
    return f"""{BASE}, {_rewind()},
days AS (SELECT CAST(unnest(generate_series((SELECT min(CAST(created_on AS DATE)) FROM issues),
                 {AS_OF} - 1, INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (SELECT rw.id, rw.created_on, days.date, rw.status_id AS i_status_id, rw.project_id AS i_project_id,
                rw.assigned_to_id AS i_assigned_to_id, rw.due_date AS i_due_date, rw.tracker_id AS i_tracker_id
         FROM rw JOIN days ON rw.created_on <= CAST(days.date AS TIMESTAMP)),
ch AS (SELECT issue_id, prop_key AS attr, journal_id, value, created_on FROM dj
       WHERE property = 'attr' AND prop_key IN ('status_id','project_id','assigned_to_id','due_date','tracker_id')),
{_grid_asof('grid', 'ch', keys, init)},
st AS (SELECT id, date, created_on, {_int('status_id')} AS status_id, {_int('project_id')} AS project_id,
              {_int('assigned_to_id')} AS assigned_to_id, {_date('due_date')} AS due_date,
              {_int('tracker_id')} AS tracker_id FROM asv),
opn AS (SELECT * FROM st WHERE {_closed('st.status_id')} = FALSE)"""


_SNAP_ATTRS = ["tracker", "project", "priority", "status", "assigned_to", "resolution"]


def snapshot_grid(first: str, last: str, change_filter: str = "") -> str:
    """WITH-body producing ``snap`` rows for days ``first``..``last`` via the grid join."""
    init = {a: f"g.i_{a}" for a in _SNAP_ATTRS}
    upd = "greatest(created_on, " + ", ".join(f"coalesce({a}_t, created_on)" for a in _SNAP_ATTRS) + ")"
    return f"""iss AS ({_export_issues()}),
ch AS (SELECT * FROM ({_tracked(_export_changes())}) x {change_filter}),
days AS (SELECT CAST(unnest(generate_series({first}, {last}, INTERVAL 1 DAY)) AS DATE) AS date),
grid AS (SELECT iss.id, iss.created_on, days.date, {', '.join(f'iss.{a} AS i_{a}' for a in _SNAP_ATTRS)}
         FROM iss JOIN days ON iss.created_on <= CAST(days.date AS TIMESTAMP)),
{_grid_asof('grid', 'ch', _SNAP_ATTRS, init)},
snap AS (SELECT id, date, {', '.join(_SNAP_ATTRS)}, created_on, {upd} AS updated_on FROM asv)"""


INCREMENTAL_SYNC = f"""WITH ex_i AS ({_export_issues()}), ex_c AS ({_export_changes()}),
start AS (SELECT min(CAST(created_on AS DATE)) AS d FROM ex_i),
days AS (SELECT CAST(unnest(generate_series((SELECT d FROM start), least((SELECT d FROM start) + 10, {AS_OF} - 1),
                 INTERVAL 1 DAY)) AS DATE) AS date),
snap AS (SELECT ex_i.id, days.date FROM ex_i JOIN days ON ex_i.created_on <= CAST(days.date AS TIMESTAMP))
SELECT 'issues' AS target, count(*) AS rows, max(id) AS last_id, CAST(NULL AS DATE) AS last_date FROM ex_i
UNION ALL SELECT 'changes', count(*), max(id), NULL FROM ex_c
UNION ALL SELECT 'issuesbyday', count(*), NULL, max(date) FROM snap"""

TIME_IN_STATUS = f"""WITH {BASE}, {_rewind()}, {_timeline(UNTIL)}
SELECT issue_id, st AS status_id, CAST(floor(sum(epoch_us(fin - eff)) / 1000000) AS BIGINT) AS seconds
FROM seg GROUP BY 1, 2 HAVING floor(sum(epoch_us(fin - eff)) / 1000000) > 0"""

WORKFLOW_VARIANTS = f"""WITH {BASE}, {_rewind()}, {_timeline(UNTIL)}, {_STAYS},
paths AS (SELECT issue_id, string_agg(coalesce(CAST(st AS VARCHAR), '?'), '>' ORDER BY eff) AS path,
                 (epoch_us(max(eff)) - epoch_us(min(eff))) / 1000000 AS seconds FROM stays GROUP BY 1)
SELECT path, count(*) AS issues, avg(seconds) AS avg_seconds FROM paths GROUP BY 1"""

ROLLBACK_ACCOUNT_EDITS = f"""WITH {BASE},
jj AS (SELECT DISTINCT dj.issue_id, dj.prop_key, dj.journal_id, ij.user_id = 3 AND ij.created_on >= TIMESTAMP '2024-01-01'
              AND ij.created_on < {UNTIL} AS edit FROM dj JOIN ij ON ij.id = dj.journal_id
       WHERE property = 'attr' AND prop_key IN ('tracker_id','project_id','priority_id','status_id','assigned_to_id','due_date')),
run AS (SELECT issue_id, prop_key, min(journal_id) AS first, count(*) AS edits FROM jj a
        WHERE edit AND NOT EXISTS (SELECT 1 FROM jj b WHERE b.issue_id = a.issue_id AND b.prop_key = a.prop_key
                                   AND b.journal_id > a.journal_id AND NOT b.edit) GROUP BY 1, 2),
back AS (SELECT run.*, (SELECT old_value FROM dj WHERE dj.journal_id = run.first AND dj.property = 'attr'
                          AND dj.prop_key = run.prop_key ORDER BY old_value NULLS FIRST LIMIT 1) AS old FROM run),
cmp AS ({' UNION ALL '.join(
        f"SELECT i.id AS issue_id, '{c}' AS attribute, CAST({(_date if c == 'due_date' else _int)('b.old')} AS VARCHAR) AS restored, "
        f"CAST(i.{c} AS VARCHAR) AS current, b.edits FROM issues i JOIN back b ON b.issue_id = i.id AND b.prop_key = '{c}'"
        for c in _COLS)})
SELECT * FROM cmp WHERE restored IS DISTINCT FROM current"""

ISSUE_CYCLE_TIME = f"""WITH {BASE}, {_rewind()}, {_timeline(None)},
fc AS (SELECT issue_id, eff AS closed_at FROM (SELECT issue_id, eff, row_number() OVER (
         PARTITION BY issue_id ORDER BY kind, created_on, journal_id) rn FROM seg WHERE {_closed('seg.st')}) WHERE rn = 1)
SELECT i.id AS issue_id, i.created_on, fc.closed_at,
       CAST(floor(epoch_us(fc.closed_at - i.created_on) / 1000000) AS BIGINT) AS seconds
FROM issues i LEFT JOIN fc ON fc.issue_id = i.id"""

ISSUE_LIFECYCLE_FACTS = f"""WITH {BASE}, {_rewind()}, {_timeline(None)},
fc AS (SELECT issue_id, eff AS closed_at FROM (SELECT issue_id, eff, row_number() OVER (
         PARTITION BY issue_id ORDER BY kind, created_on, journal_id) rn FROM seg WHERE {_closed('seg.st')}) WHERE rn = 1),
lc AS (SELECT issue_id, max(eff) AS last_closed FROM seg
       WHERE {_closed('seg.st')} AND (pos = 1 OR NOT {_closed('seg.prev_st')}) GROUP BY 1),
ro AS (SELECT dj.issue_id, count(*) AS n FROM dj JOIN issue_statuses so ON so.id = {_int('dj.old_value')}
       JOIN issue_statuses sn ON sn.id = {_int('dj.value')}
       WHERE dj.property = 'attr' AND dj.prop_key = 'status_id' AND so.is_closed AND NOT sn.is_closed GROUP BY 1)
SELECT rw.id AS issue_id, rw.created_on,
       CASE WHEN rw.assigned_to_id IS NOT NULL THEN rw.created_on ELSE (SELECT min(created_on) FROM dj
         WHERE dj.issue_id = rw.id AND property = 'attr' AND prop_key = 'assigned_to_id'
           AND {_int('dj.value')} IS NOT NULL) END AS first_assigned_at,
       fc.closed_at AS first_closed_at, lc.last_closed AS last_closed_at,
       (SELECT count(*) FROM dj WHERE dj.issue_id = rw.id AND property = 'attr' AND prop_key = 'status_id') AS status_changes,
       coalesce(ro.n, 0) AS reopens,
       (SELECT count(*) FROM ij WHERE ij.issue_id = rw.id AND regexp_matches(ij.notes, '[^ \\t\\n\\r\\f\\v]')) AS comments
FROM rw LEFT JOIN fc ON fc.issue_id = rw.id LEFT JOIN lc ON lc.issue_id = rw.id LEFT JOIN ro ON ro.issue_id = rw.id"""

AUDIT_CHAIN_BREAKS = f"""WITH {BASE},
t AS (SELECT issue_id, property, prop_key, journal_id, old_value, value,
             lag(value) OVER (PARTITION BY issue_id, property, prop_key ORDER BY journal_id, value NULLS FIRST,
               old_value NULLS FIRST) AS prev,
             row_number() OVER (PARTITION BY issue_id, property, prop_key ORDER BY journal_id, value NULLS FIRST,
               old_value NULLS FIRST) AS rn
      FROM dj WHERE (property = 'attr' AND prop_key IN ('status_id','assigned_to_id','tracker_id','project_id',
                     'priority_id','due_date')) OR (property = 'cf' AND prop_key = (SELECT rkey FROM res)))
SELECT issue_id, prop_key, journal_id, prev AS expected, old_value AS found FROM t
WHERE rn > 1 AND coalesce(prev, '') <> coalesce(old_value, '')"""

ISSUE_ATTRIBUTE_HISTORY = f"""WITH iss AS ({_export_issues().replace(f"rw.created_on < {CUTOFF} AND ", "")}),
ch AS (SELECT * FROM ({_tracked(_export_changes().replace(f"WHERE ij.created_on < {CUTOFF}", ""))}) x
       WHERE issue_id IN (SELECT id FROM iss)),
one AS (SELECT * FROM (SELECT ch.*, row_number() OVER (PARTITION BY issue_id, attr, journal_id
          ORDER BY value DESC NULLS LAST) rn FROM ch) WHERE rn = 1),
seqd AS (SELECT issue_id, attr, value, journal_id, created_on,
                row_number() OVER (PARTITION BY issue_id, attr ORDER BY created_on, journal_id) AS seq,
                lead(created_on) OVER (PARTITION BY issue_id, attr ORDER BY created_on, journal_id) AS nxt FROM one),
init AS (SELECT iss.id AS issue_id, a.attr, CASE a.attr WHEN 'tracker' THEN tracker WHEN 'project' THEN project
           WHEN 'priority' THEN priority WHEN 'status' THEN status WHEN 'assigned_to' THEN assigned_to
           ELSE resolution END AS value, iss.created_on
         FROM iss, (SELECT unnest(['tracker','project','priority','status','assigned_to','resolution']) AS attr) a)
SELECT init.issue_id, init.attr AS attribute, CAST(0 AS BIGINT) AS seq, init.value, CAST(NULL AS BIGINT) AS journal_id,
       init.created_on AS valid_from, s.created_on AS valid_to
FROM init LEFT JOIN seqd s ON s.issue_id = init.issue_id AND s.attr = init.attr AND s.seq = 1
UNION ALL
SELECT issue_id, attr, seq, value, journal_id, created_on, nxt FROM seqd"""

DAILY_STATUS_COUNTS = f"""WITH {snapshot_grid("(SELECT min(CAST(created_on AS DATE)) FROM iss)", f"{AS_OF} - 1")}
SELECT date, status, count(*) AS issues FROM snap GROUP BY 1, 2"""

_LATER = "TIMESTAMP '2025-01-01 00:00:00'"
_WHOLE_SNAPSHOT = snapshot_grid("(SELECT min(CAST(created_on AS DATE)) FROM iss)", "DATE '2024-12-31'").replace(CUTOFF, _LATER)
_SHOWN = f"{', '.join(_SNAP_ATTRS)}, created_on, updated_on"

SNAPSHOT_RANGES = f"""WITH {_WHOLE_SNAPSHOT},
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY id, {_SHOWN} ORDER BY date) AS INTEGER) AS run FROM snap)
SELECT id, min(date) AS first_date, nullif(max(date), DATE '2024-12-31') AS last_date, {_SHOWN}
FROM runs GROUP BY id, run, {_SHOWN}"""

SNAPSHOT_REPORT = f"""WITH {_WHOLE_SNAPSHOT}
SELECT row_number() OVER (ORDER BY date, id DESC) AS position, id, date, {_SHOWN} FROM snap"""

STATE_AT_COMMENTS = f"""WITH iss AS ({_export_issues().replace(f"rw.created_on < {CUTOFF} AND ", "")}),
ch AS ({_tracked(_export_changes().replace(f"WHERE ij.created_on < {CUTOFF}", ""))}),
com AS (SELECT DISTINCT j.id AS journal_id, journalized_id AS issue_id, {_NAME} AS author, j.created_on AS commented_at
        FROM journals j LEFT JOIN users u ON u.id = j.user_id
        WHERE journalized_type = 'Issue' AND regexp_matches(notes, '[^\\s]') AND journalized_id IN (SELECT id FROM iss)),
win AS (SELECT com.journal_id, ch.attr, ch.value, row_number() OVER (PARTITION BY com.journal_id, ch.attr
          ORDER BY ch.journal_id DESC, ch.value DESC NULLS LAST) AS rn
        FROM com JOIN ch ON ch.issue_id = com.issue_id AND ch.created_on <= com.commented_at)
SELECT com.*, {", ".join(f"""CASE WHEN w_{a}.attr IS NULL THEN iss.{a} ELSE w_{a}.value END AS {a}""" for a in _SNAP_ATTRS)}
FROM com JOIN iss ON iss.id = com.issue_id {" ".join(
    f"""LEFT JOIN win w_{a} ON w_{a}.journal_id = com.journal_id AND w_{a}.attr = '{a}' AND w_{a}.rn = 1""" for a in _SNAP_ATTRS)}"""

ISSUE_STATE_AT = f"""WITH iss AS ({_export_issues().replace(f"rw.created_on < {CUTOFF} AND ", "")}),
ch AS ({_tracked(_export_changes().replace(f"WHERE ij.created_on < {CUTOFF}", ""))}),
grid AS (SELECT iss.*, CAST({INSTANT} AS DATE) AS date FROM iss WHERE created_on <= {INSTANT}),
{', '.join(f'''a_{a} AS (SELECT c.issue_id AS id, arg_max_null(c.value, {{'j': c.journal_id, 'n': c.value IS NOT NULL,
     'v': coalesce(c.value, '')}}) AS v, arg_max_null(c.created_on, {{'j': c.journal_id, 'n': c.value IS NOT NULL,
     'v': coalesce(c.value, '')}}) AS t FROM ch c WHERE c.attr = '{a}' AND c.created_on <= {INSTANT} GROUP BY 1)'''
           for a in _SNAP_ATTRS)}
SELECT g.id, {', '.join(f'CASE WHEN a_{a}.id IS NOT NULL THEN a_{a}.v ELSE g.{a} END AS {a}' for a in _SNAP_ATTRS)},
       g.created_on, greatest(g.created_on, {', '.join(f'coalesce(a_{a}.t, g.created_on)' for a in _SNAP_ATTRS)}) AS updated_on
FROM grid g {' '.join(f'LEFT JOIN a_{a} ON a_{a}.id = g.id' for a in _SNAP_ATTRS)}"""

DAILY_BACKLOG_BY_ROOT_PROJECT = f"""WITH {_id_grid()}, {_DEPTHS}
SELECT opn.date, depth.root_id AS root_project_id, count(*) AS open_issues
FROM opn LEFT JOIN depth ON depth.id = opn.project_id GROUP BY 1, 2"""

ASSIGNEE_DAILY_LOAD = f"""WITH {_id_grid()}
SELECT date, assigned_to_id AS assignee_id, count(*) AS open_issues FROM opn
WHERE assigned_to_id IS NOT NULL GROUP BY 1, 2"""

OVERDUE_OPEN_DAILY = f"""WITH {_id_grid()}
SELECT days.date, (SELECT count(*) FROM opn WHERE opn.date = days.date AND opn.due_date < days.date) AS overdue
FROM days"""

OPEN_AGE_BUCKETS_DAILY = f"""WITH {_id_grid()},
aged AS (SELECT date, CAST(floor(epoch_us(CAST(date AS TIMESTAMP) - created_on) / 86400000000) AS BIGINT) AS age
         FROM opn)
SELECT date, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
                  WHEN age <= 365 THEN '91-365' ELSE '366+' END AS bucket, count(*) AS open_issues
FROM aged GROUP BY 1, 2"""

RELATION_CLUSTERS = f"""WITH {BASE},
rel AS (SELECT issue_id, prop_key, journal_id, {_int('coalesce(value, old_value)')} AS other, value IS NOT NULL AS adds
        FROM dj WHERE property = 'relation'),
cur AS (SELECT issue_id, other FROM (SELECT *, row_number() OVER (PARTITION BY issue_id, prop_key, other
          ORDER BY journal_id DESC, adds DESC) rn FROM rel WHERE other IS NOT NULL) WHERE rn = 1 AND adds),
e AS (SELECT issue_id AS a, other AS b FROM cur WHERE issue_id <> other
      UNION SELECT other, issue_id FROM cur WHERE issue_id <> other),
comp AS (WITH RECURSIVE reach(v, c) AS (SELECT a, a FROM e UNION SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.v)
         SELECT v, min(c) AS c FROM reach GROUP BY v)
SELECT v AS issue_id, c AS cluster_id, count(*) OVER (PARTITION BY c) AS size FROM comp"""

BLOCKING_ISSUES = f"""WITH {BASE},
rel AS (SELECT issue_id, journal_id, {_int('coalesce(value, old_value)')} AS other, value IS NOT NULL AS adds
        FROM dj WHERE property = 'relation' AND prop_key = 'blocks'),
opened AS (SELECT i.id FROM issues i LEFT JOIN issue_statuses s ON s.id = i.status_id WHERE NOT coalesce(s.is_closed, FALSE)),
b AS (SELECT issue_id AS a, other AS b FROM rel WHERE issue_id <> other AND issue_id IN (FROM opened) AND other IN (FROM opened)
      GROUP BY ALL HAVING arg_max(adds, 2 * journal_id + CAST(adds AS INTEGER))),
held AS (WITH RECURSIVE reach(a, b) AS (SELECT a, b FROM b UNION SELECT reach.a, b.b FROM reach JOIN b ON b.a = reach.b)
         FROM reach)
SELECT a AS issue_id, (SELECT count(*) FROM b WHERE b.a = held.a) AS direct, count(*) FILTER (a <> b) AS total,
       bool_or(a = b) AS in_cycle FROM held GROUP BY a"""

ARCHIVE_PROJECTS = f"""WITH {BASE}, {_closure('listed', "list_contains(string_split('service-desk', ','), identifier)")},
ai AS (SELECT * FROM issues WHERE project_id IN (FROM listed)),
aj AS (SELECT * FROM ij WHERE issue_id IN (SELECT id FROM ai)),
ad AS (SELECT * FROM d WHERE journal_id IN (SELECT id FROM aj)),
past AS (SELECT prop_key, {_int('old_value')} AS id FROM ad WHERE property = 'attr'
         UNION SELECT prop_key, {_int('value')} FROM ad WHERE property = 'attr'),
people AS (SELECT author_id AS id FROM ai UNION SELECT assigned_to_id FROM ai UNION SELECT user_id FROM aj
           UNION SELECT id FROM past WHERE prop_key = 'assigned_to_id'),
above AS (WITH RECURSIVE up(id) AS (
            SELECT id FROM projects WHERE id IN (SELECT id FROM listed UNION SELECT id FROM past WHERE prop_key = 'project_id')
            UNION SELECT p.parent_id FROM projects p JOIN up ON up.id = p.id WHERE p.parent_id IS NOT NULL) FROM up)
SELECT table_name, id, count(*) AS rows FROM (
  SELECT 'issues' AS table_name, id FROM ai UNION ALL SELECT 'journals', id FROM aj UNION ALL SELECT 'journal_details', journal_id FROM ad
  UNION ALL SELECT 'users', id FROM users WHERE id IN (FROM people) UNION ALL SELECT 'projects', id FROM projects WHERE id IN (FROM above)
  UNION ALL SELECT 'trackers', id FROM trackers UNION ALL SELECT 'issue_statuses', id FROM issue_statuses
  UNION ALL SELECT 'enumerations', id FROM enumerations UNION ALL SELECT 'custom_fields', id FROM custom_fields) GROUP BY ALL"""

SOURCE_VALIDATION = f"""WITH {BASE},
rules(table_name, rule) AS (VALUES ('journals','repeated'), ('journals','missing_issue'), ('journals','missing_user'),
  ('journals','late'), ('journal_details','repeated'), ('journal_details','missing_journal'),
  ('journal_details','bad_id'), ('issues','missing_tracker'), ('issues','missing_project'), ('issues','missing_status'),
  ('issues','missing_author'), ('issues','missing_assignee'), ('issues','bad_priority'), ('projects','missing_parent'),
  ('projects','in_cycle')),
lt AS (SELECT id, created_on, max(created_on) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
       FROM j),
anc AS (WITH RECURSIVE up(id, cur, steps) AS (SELECT id, parent_id, 1 FROM projects WHERE parent_id IS NOT NULL
          UNION ALL SELECT up.id, p.parent_id, up.steps + 1 FROM up JOIN projects p ON p.id = up.cur
          WHERE p.parent_id IS NOT NULL AND up.steps < (SELECT count(*) FROM projects))
        SELECT DISTINCT id FROM up WHERE cur = id),
counts(table_name, rule, n) AS (
  SELECT 'journals', 'repeated', (SELECT count(*) FROM journals) - (SELECT count(*) FROM j) UNION ALL
  SELECT 'journals', 'missing_issue', (SELECT count(*) FROM ij WHERE issue_id NOT IN (SELECT id FROM issues)) UNION ALL
  SELECT 'journals', 'missing_user', (SELECT count(*) FROM j WHERE user_id NOT IN (SELECT id FROM users)) UNION ALL
  SELECT 'journals', 'late', (SELECT count(*) FROM lt WHERE created_on < pm) UNION ALL
  SELECT 'journal_details', 'repeated', (SELECT count(*) FROM journal_details) - (SELECT count(*) FROM d) UNION ALL
  SELECT 'journal_details', 'missing_journal', (SELECT count(*) FROM d WHERE journal_id NOT IN (SELECT id FROM j)) UNION ALL
  SELECT 'journal_details', 'bad_id', (SELECT count(*) FROM d WHERE property = 'attr'
     AND prop_key IN ('status_id','assigned_to_id','tracker_id','project_id','priority_id')
     AND ((old_value <> '' AND NOT regexp_full_match(old_value, '[+-]?[0-9]+'))
          OR (value <> '' AND NOT regexp_full_match(value, '[+-]?[0-9]+')))) UNION ALL
  SELECT 'issues', 'missing_tracker', (SELECT count(*) FROM issues WHERE tracker_id NOT IN (SELECT id FROM trackers)) UNION ALL
  SELECT 'issues', 'missing_project', (SELECT count(*) FROM issues WHERE project_id NOT IN (SELECT id FROM projects)) UNION ALL
  SELECT 'issues', 'missing_status', (SELECT count(*) FROM issues WHERE status_id NOT IN (SELECT id FROM issue_statuses)) UNION ALL
  SELECT 'issues', 'missing_author', (SELECT count(*) FROM issues WHERE author_id NOT IN (SELECT id FROM users)) UNION ALL
  SELECT 'issues', 'missing_assignee', (SELECT count(*) FROM issues WHERE assigned_to_id NOT IN (SELECT id FROM users)) UNION ALL
  SELECT 'issues', 'bad_priority', (SELECT count(*) FROM issues WHERE priority_id NOT IN
     (SELECT id FROM enumerations WHERE type = 'IssuePriority')) UNION ALL
  SELECT 'projects', 'missing_parent', (SELECT count(*) FROM projects WHERE parent_id NOT IN (SELECT id FROM projects)) UNION ALL
  SELECT 'projects', 'in_cycle', (SELECT count(*) FROM anc))
SELECT rules.table_name, rules.rule, CAST(counts.n AS BIGINT) AS rows FROM rules
JOIN counts ON counts.table_name = rules.table_name AND counts.rule = rules.rule"""


EXPORT_CHANGES_STREAM = _export_changes()

STATUS_CHANGE_COUNTS_STREAM = f"""WITH {BASE}
SELECT CAST(dj.created_on AS DATE) AS date, s.name AS status, count(*) AS changes
FROM dj LEFT JOIN issue_statuses s ON s.id = {_int('dj.value')}
WHERE dj.property = 'attr' AND dj.prop_key = 'status_id' GROUP BY 1, 2"""

DAILY_SNAPSHOT_STREAM = f"""WITH {snapshot_grid("(SELECT min(CAST(created_on AS DATE)) FROM issues)", f"{AS_OF} - 1")}
SELECT * FROM snap"""

DAILY_BACKLOG_BY_TRACKER = f"""WITH {_id_grid()}
SELECT opn.date, t.name AS tracker, count(*) AS open_issues
FROM opn LEFT JOIN trackers t ON t.id = opn.tracker_id GROUP BY 1, 2"""

HANDOFF_LATENCY = f"""WITH {BASE},
a AS (SELECT journal_id, issue_id, {_int('value')} AS user_id, created_on FROM dj
      WHERE property = 'attr' AND prop_key = 'assigned_to_id')
SELECT a.journal_id, a.issue_id, a.user_id, a.created_on AS assigned_at,
       (SELECT min(created_on) FROM ij WHERE ij.issue_id = a.issue_id AND ij.user_id = a.user_id
          AND ij.created_on >= a.created_on) AS first_journal_at,
       CAST(floor(epoch_us((SELECT min(created_on) FROM ij WHERE ij.issue_id = a.issue_id
          AND ij.user_id = a.user_id AND ij.created_on >= a.created_on) - a.created_on) / 1000000) AS BIGINT) AS seconds
FROM a WHERE a.user_id IS NOT NULL"""

FIELD_CHURN = """SELECT j.journalized_id AS issue_id, property, prop_key, count(*) AS changes,
       count(*) - count(DISTINCT coalesce('=' || nullif(value, ''), '')) AS returns,
       min(j.created_on) AS first_changed_on, max(j.created_on) AS last_changed_on
FROM (SELECT DISTINCT id, journalized_id, journalized_type, created_on FROM journals) j
JOIN (SELECT DISTINCT * FROM journal_details) d ON d.journal_id = j.id
WHERE journalized_type = 'Issue' AND property IN ('attr', 'cf') GROUP BY 1, 2, 3 HAVING count(*) > 1"""
