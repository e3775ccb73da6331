"""The same results written as DuckDB SQL over views named like the landed tables.

Tests run these statements against the same Parquet files and compare them
with the Spark jobs.  They are written independently of the Spark plans: the
linkage, for instance, is a single left join with an OR condition instead of
the player-day equi-join plan.
"""

from __future__ import annotations

# Cut a text into \xNN runs, lone backslashes and other stretches.
_PIECES = r"'(?:\\x[0-9A-Fa-f]{2})+|\\|[^\\]+'"
_RUN = r"'(?:\\x[0-9A-Fa-f]{2})+'"
_UTF8 = (
    "'(?:[0-7][0-9a-f]|(?:c[2-9a-f]|d[0-9a-f])[89ab][0-9a-f]|e0[ab][0-9a-f][89ab][0-9a-f]"
    "|(?:e[1-9a-c]|e[ef])[89ab][0-9a-f][89ab][0-9a-f]|ed[89][0-9a-f][89ab][0-9a-f]"
    "|f0[9ab][0-9a-f][89ab][0-9a-f][89ab][0-9a-f]|f[1-3][89ab][0-9a-f][89ab][0-9a-f][89ab][0-9a-f]"
    "|f4[89][0-9a-f][89ab][0-9a-f][89ab][0-9a-f])+'"
)
_FOLD_REPLACEMENTS = [
    ("ß", "ss"), ("ẞ", "SS"), ("Æ", "AE"), ("æ", "ae"), ("Œ", "OE"), ("œ", "oe"), ("Þ", "TH"),
    ("þ", "th"), ("Ĳ", "IJ"), ("ĳ", "ij"), ("Ø", "O"), ("ø", "o"), ("Đ", "D"), ("đ", "d"),
    ("Ð", "D"), ("ð", "d"), ("Ł", "L"), ("ł", "l"), ("Ħ", "H"), ("ħ", "h"), ("Ŧ", "T"),
    ("ŧ", "t"), ("ı", "i"), ("Ŀ", "L"), ("ŀ", "l"), ("ƒ", "f"),
]


def fold_sql(expr: str) -> str:
    out = expr
    for src, dst in _FOLD_REPLACEMENTS:
        out = f"replace({out}, '{src}', '{dst}')"
    return f"strip_accents({out})"


def clean_sql(expr: str) -> str:
    decoded = (
        f"array_to_string(list_transform(regexp_extract_all({expr}, {_PIECES}), "
        f"lambda p: CASE WHEN regexp_full_match(p, {_RUN}) "
        f"AND regexp_full_match(lower(replace(p, '\\x', '')), {_UTF8}) "
        f"THEN decode(unhex(replace(p, '\\x', ''))) ELSE p END), '')"
    )
    return fold_sql(f"replace({decoded}, '\\''', '''')")


def token_sql(expr: str, n: int) -> str:
    return f"string_split({expr}, ' ')[{n}]"


def unwrap_sql(expr: str) -> str:
    return f"CASE WHEN length({expr}) <= 2 THEN '' ELSE substring({expr}, 2, length({expr}) - 2) END"


def innings_sql(ip: str) -> str:
    d = f"CAST({ip} AS DECIMAL(7,1))"
    return (
        f"CAST(CAST(floor({d}) AS DECIMAL(6,2)) + CASE CAST({d} * 10 % 10 AS INT) "
        f"WHEN 1 THEN 0.33 WHEN 2 THEN 0.66 ELSE 0 END AS DECIMAL(6,2))"
    )


BAT_COUNTS = "PA, AB, R, H, doubles, triples, HR, RBI, BB, HBP, SH, SB"

_SLOTS = """
slots AS (
  SELECT DISTINCT s.league_id, s.day_period, s.team_id, s.slot_no, s.player_id, s.position,
         s.status, s.fetched_at, t.team_name
  FROM roster_slots s JOIN teams t ON s.league_id = t.league_id AND s.team_id = t.team_id
),
role_slots AS (
  SELECT s.league_id, s.day_period, s.team_id, s.slot_no, s.team_name, s.player_id, s.position,
         p.roster_name,
         CASE WHEN s.position IS NOT DISTINCT FROM 'P' THEN 'pitcher' ELSE 'batter' END AS role
  FROM slots s LEFT JOIN players p ON s.player_id = p.player_id
  WHERE s.status = 'ACTIVE'
),
xw AS (
  SELECT {unwrap} AS mapped_id, mlb_id FROM crosswalk WHERE mlb_id IS NOT NULL
)""".format(unwrap=unwrap_sql("wrapped_id"))


def _named(cols: str, table: str) -> str:
    return f"""
{table}_named AS (
  SELECT c.day_period, c.week_period, {cols},
         {clean_sql(token_sql('l.stat_name', 1))} AS first_name,
         {clean_sql(token_sql('l.stat_name', 2))} AS last_name
  FROM {table} l JOIN calendar c ON c.cal_date = l.stat_date
),
{table}_copies AS (
  SELECT n.*, n.last_name || ', ' || n.first_name AS match_name, x.mapped_id,
         CASE WHEN x.mlb_id IS NULL THEN 1 ELSE 0 END AS unmapped
  FROM {table}_named n LEFT JOIN xw x ON n.mlb_id = x.mlb_id
)"""


_LINK_ON = """s.day_period = c.day_period AND (
    (c.unmapped = 0 AND s.player_id = c.mapped_id)
    OR (c.unmapped = 1 AND lower({fold_roster}) = lower({fold_match})))""".format(
    fold_roster=fold_sql("s.roster_name"), fold_match=fold_sql("c.match_name")
)

_BAT_LINE_COLS = f"l.stat_date, l.stat_name, l.mlb_id, {', '.join('l.' + c.strip() for c in BAT_COUNTS.split(','))}"

_PITCH_LINE_COLS = (
    "l.stat_date, l.stat_name, l.date_text, l.mlb_id, l.GS, l.W, l.SV, "
    "CASE WHEN isnan(l.IP) THEN NULL ELSE l.IP END AS IP, l.H, l.ER, l.BB, l.SO, l.HR"
)

_HOLDS = """
appearances AS (
  SELECT pitcher, game_date, min(fld_score) AS pre_fld_score, min(bat_score) AS pre_bat_score,
         max(post_fld_score) AS post_fld_score, max(post_bat_score) AS post_bat_score
  FROM pitches GROUP BY pitcher, game_date
),
hold_set AS (
  SELECT pitcher AS mlb_id, game_date, 1 AS HLD FROM appearances
  WHERE pre_bat_score < pre_fld_score AND pre_fld_score - pre_bat_score <= 3
    AND post_bat_score < post_fld_score
)"""

LINKED_BATTING_CTES = f"""WITH {_SLOTS},
{_named(_BAT_LINE_COLS, 'batting_lines')},
linked_bat AS (
  SELECT s.league_id, s.day_period, s.team_id, s.slot_no, s.team_name, s.player_id, s.position,
         s.roster_name, c.stat_date, c.stat_name, c.mlb_id, {', '.join('c.' + c.strip() for c in BAT_COUNTS.split(','))},
         c.first_name, c.last_name, c.match_name, c.mapped_id, c.unmapped
  FROM (SELECT * FROM role_slots WHERE role = 'batter') s
  LEFT JOIN batting_lines_copies c ON {_LINK_ON}
)"""

LINKED_PITCHING_CTES = f"""WITH {_SLOTS},
{_named(_PITCH_LINE_COLS, 'pitching_lines')},
{_HOLDS},
pitch_copies AS (
  SELECT c.*, {innings_sql('c.IP')} AS innings,
         CASE WHEN c.IP >= 6 AND c.ER <= 3 THEN 1 ELSE 0 END AS QS,
         CAST(try_strptime(c.date_text, '%b %d, %Y') AS DATE) AS game_date
  FROM pitching_lines_copies c
),
linked_pitch AS (
  SELECT s.league_id, s.day_period, s.team_id, s.slot_no, s.team_name, s.player_id, s.position,
         s.roster_name, c.stat_date, c.stat_name, c.date_text, c.mlb_id, c.GS, c.W, c.SV, c.IP,
         c.H, c.ER, c.BB, c.SO, c.HR, c.first_name, c.last_name, c.innings, c.QS, c.match_name,
         c.mapped_id, c.unmapped,
         CASE WHEN c.GS = 0 AND c.SV IS NULL AND c.W IS NULL AND c.IP >= 0.1 THEN 1 ELSE 0 END
           AS hold_candidate,
         c.game_date
  FROM (SELECT * FROM role_slots WHERE role = 'pitcher') s
  LEFT JOIN pitch_copies c ON {_LINK_ON}
),
linked_pitch_hld AS (
  SELECT l.*, h.HLD FROM linked_pitch l
  LEFT JOIN hold_set h ON l.mlb_id = h.mlb_id AND l.game_date = h.game_date AND l.hold_candidate = 1
)"""

LINKED_BATTING_SQL = LINKED_BATTING_CTES + "\nSELECT * FROM linked_bat"
LINKED_PITCHING_SQL = LINKED_PITCHING_CTES + "\nSELECT * FROM linked_pitch_hld"


def _bat_totals(where: str, by: str) -> str:
    by_sel = f"{by}, " if by else ""
    return f"""
bat_rows AS (
  SELECT l.*, c.week_period FROM linked_bat l
  JOIN (SELECT DISTINCT day_period, week_period FROM calendar) c ON l.day_period = c.day_period
  WHERE {where}
),
bat_totals AS (
  SELECT league_id, team_id, team_name, {by_sel}
         sum(R) AS R, sum(H) AS H, sum(RBI) AS RBI, sum(HR) AS HR, sum(SB) AS SB, sum(AB) AS AB,
         sum(HBP) AS HBP, sum(BB) AS BB, sum(PA) AS PA, sum(SH) AS SH, sum(doubles) AS doubles,
         sum(triples) AS triples, sum(H - (doubles + triples + HR)) AS singles
  FROM bat_rows GROUP BY ALL
)"""


def _bat_card(by: str) -> str:
    by_sel = f"{by}, " if by else ""
    return f"""
SELECT league_id, team_id, team_name, {by_sel}CAST(R AS BIGINT) AS R, CAST(HR AS BIGINT) AS HR,
       CAST(RBI AS BIGINT) AS RBI, CAST(SB AS BIGINT) AS SB,
       H / NULLIF(AB, 0) AS BAVG,
       (BB + H + HBP - SH) / NULLIF(PA, 0) AS OBP,
       (singles + 2 * doubles + 3 * triples + 4 * HR) / NULLIF(AB, 0) AS SLG,
       (BB + H + HBP - SH) / NULLIF(PA, 0)
         + (singles + 2 * doubles + 3 * triples + 4 * HR) / NULLIF(AB, 0) AS OPS
FROM bat_totals"""


def _pitch_totals(where: str, by: str) -> str:
    by_sel = f"{by}, " if by else ""
    return f"""
pitch_rows AS (
  SELECT l.*, c.week_period FROM linked_pitch_hld l
  JOIN (SELECT DISTINCT day_period, week_period FROM calendar) c ON l.day_period = c.day_period
  WHERE {where}
),
pitch_totals AS (
  SELECT league_id, team_id, team_name, {by_sel}
         CAST(sum(BB) AS BIGINT) AS BB, CAST(sum(W) AS BIGINT) AS W,
         CAST(sum(9 * ER) AS BIGINT) AS ER9, CAST(sum(BB + H) AS BIGINT) AS WH,
         CAST(sum(innings) AS DECIMAL(18,2)) AS IPS, CAST(sum(SO) AS BIGINT) AS K,
         CAST(sum(H) AS BIGINT) AS H, CAST(sum(HR) AS BIGINT) AS HR, CAST(sum(SV) AS BIGINT) AS SV,
         CAST(sum(HLD) AS BIGINT) AS HLD,
         CAST(sum(CASE WHEN IP >= 6 AND ER <= 3 THEN 1 ELSE 0 END) AS BIGINT) AS QS
  FROM pitch_rows GROUP BY ALL
)"""


def _pitch_card(by: str) -> str:
    by_sel = f"{by}, " if by else ""
    return f"""
SELECT league_id, team_id, team_name, {by_sel}K,
       CAST(ER9 AS DOUBLE) / NULLIF(CAST(IPS AS DOUBLE), 0) AS ERA,
       CAST(WH AS DOUBLE) / NULLIF(CAST(IPS AS DOUBLE), 0) AS WHIP,
       HR AS HRA, SV, HLD, SV + HLD AS SVHD, 3 * QS + 2 * W AS WQS4
FROM pitch_totals"""


WEEK3 = "week_period = 3"
SEASON = "TRUE"

BATTING_SCORECARD_WEEK3_SQL = LINKED_BATTING_CTES + "," + _bat_totals(WEEK3, "") + _bat_card("")
PITCHING_SCORECARD_WEEK3_SQL = LINKED_PITCHING_CTES + "," + _pitch_totals(WEEK3, "") + _pitch_card("")
WEEKLY_BATTING_SCORECARDS_SQL = LINKED_BATTING_CTES + "," + _bat_totals(SEASON, "week_period") + _bat_card("week_period")
WEEKLY_PITCHING_SCORECARDS_SQL = LINKED_PITCHING_CTES + "," + _pitch_totals(SEASON, "week_period") + _pitch_card("week_period")
DAILY_BATTING_SCORECARDS_SQL = LINKED_BATTING_CTES + "," + _bat_totals(SEASON, "day_period") + _bat_card("day_period")
DAILY_PITCHING_SCORECARDS_SQL = LINKED_PITCHING_CTES + "," + _pitch_totals(SEASON, "day_period") + _pitch_card("day_period")
SEASON_BATTING_SCORECARDS_SQL = LINKED_BATTING_CTES + "," + _bat_totals(SEASON, "") + _bat_card("")
SEASON_PITCHING_SCORECARDS_SQL = LINKED_PITCHING_CTES + "," + _pitch_totals(SEASON, "") + _pitch_card("")
TEAM_BATTING_TOTALS_SQL = (
    LINKED_BATTING_CTES + "," + _bat_totals(SEASON, "week_period")
    + "\nSELECT league_id, team_id, team_name, week_period, R, H, RBI, HR, SB, AB, HBP, BB, PA, SH,"
      " doubles, triples, singles FROM bat_totals"
)
TEAM_PITCHING_TOTALS_SQL = LINKED_PITCHING_CTES + "," + _pitch_totals(SEASON, "week_period") + "\nSELECT * FROM pitch_totals"

CALENDAR_SQL = "SELECT cal_date, day_period, week_period FROM calendar"

PERIOD_DATES_WEEK3_SQL = "SELECT cal_date, day_period FROM calendar WHERE week_period = 3"

PERIOD_BOUNDS_SQL = """
SELECT 'week' AS period_type, week_period AS period, min(cal_date) AS start_date,
       max(cal_date) AS end_date, count(*) AS n_dates FROM calendar GROUP BY week_period
UNION ALL
SELECT 'day', day_period, min(cal_date), max(cal_date), count(*) FROM calendar GROUP BY day_period"""

TEAM_INGEST_SQL = """
SELECT team_id, league_id, team_name, team_ord FROM (
  SELECT *, count(*) OVER (PARTITION BY team_id) AS n_id,
         count(*) OVER (PARTITION BY league_id, team_ord) AS n_ord FROM teams)
WHERE n_id = 1 AND n_ord = 1"""

PLAYER_DIRECTORY_SQL = """
SELECT player_id, roster_name, string_split(roster_name, ' ')[2] AS first_name,
       split_part(roster_name, ',', 1) AS last_name, rotowire_id, stats_inc_id, sport_radar_id
FROM players"""

ROSTER_INGEST_SQL = """
SELECT DISTINCT s.league_id, s.day_period, s.team_id, s.slot_no, s.player_id, s.position, s.status,
       s.fetched_at
FROM roster_slots s SEMI JOIN teams t ON s.league_id = t.league_id AND s.team_id = t.team_id"""

CROSSWALK_INGEST_SQL = f"SELECT {unwrap_sql('wrapped_id')} AS mapped_id, mlb_id FROM crosswalk"

BATTING_LINES_INGEST_SQL = """
SELECT b.stat_date, c.day_period, c.week_period, b.stat_name, b.mlb_id, b.PA, b.AB, b.R, b.H,
       b.doubles, b.triples, b.HR, b.RBI, b.BB, b.HBP, b.SH, b.SB, b.loaded_at
FROM batting_lines b JOIN calendar c ON c.cal_date = b.stat_date"""

PITCHING_LINES_INGEST_SQL = f"""
SELECT p.stat_date, c.day_period, c.week_period, p.stat_name, p.date_text, p.mlb_id, p.GS, p.W,
       p.SV, p.IP, p.H, p.ER, p.BB, p.SO, p.HR, {innings_sql('p.IP')} AS innings,
       CASE WHEN p.IP >= 6 AND p.ER <= 3 THEN 1 ELSE 0 END AS QS,
       CASE WHEN p.GS = 0 AND p.W IS NULL AND p.SV IS NULL AND p.IP >= 0.1 THEN 1 ELSE 0 END
         AS hold_candidate,
       CAST(try_strptime(p.date_text, '%b %d, %Y') AS DATE) AS game_date
FROM pitching_lines p JOIN calendar c ON c.cal_date = p.stat_date"""

PITCH_EVENTS_WEEK3_SQL = """
SELECT game_pk, game_date, pitcher, fld_score, bat_score, post_fld_score, post_bat_score
FROM pitches
WHERE game_date BETWEEN (SELECT min(cal_date) FROM calendar WHERE week_period = 3)
                    AND (SELECT max(cal_date) FROM calendar WHERE week_period = 3)"""

ENRICHED_ROSTERS_SQL = f"""WITH {_SLOTS}
SELECT s.league_id, s.day_period, s.team_id, s.slot_no, s.team_name, s.player_id, s.position,
       p.roster_name, s.status, string_split(p.roster_name, ' ')[2] AS first_name,
       split_part(p.roster_name, ',', 1) AS last_name, p.rotowire_id, p.stats_inc_id, p.sport_radar_id
FROM slots s LEFT JOIN players p ON s.player_id = p.player_id"""

ACTIVE_SLOTS_BY_ROLE_SQL = f"""WITH {_SLOTS}
SELECT league_id, day_period, team_id, slot_no, player_id, position, role FROM role_slots"""

STAT_NAME_KEYS_SQL = f"""
SELECT stat_name, first_name, last_name, last_name || ', ' || first_name AS match_name FROM (
  SELECT stat_name, {clean_sql(token_sql('stat_name', 1))} AS first_name,
         {clean_sql(token_sql('stat_name', 2))} AS last_name
  FROM (SELECT stat_name FROM batting_lines UNION SELECT stat_name FROM pitching_lines))"""

MAPPED_BATTING_LINES_SQL = f"""WITH {_SLOTS}
SELECT b.stat_date, b.stat_name, b.mlb_id, b.PA, b.AB, b.R, b.H, b.doubles, b.triples, b.HR, b.RBI,
       b.BB, b.HBP, b.SH, b.SB, b.first_name, b.last_name, b.last_name || ', ' || b.first_name AS match_name,
       x.mapped_id, CASE WHEN x.mlb_id IS NULL THEN 1 ELSE 0 END AS unmapped
FROM (SELECT *, {clean_sql(token_sql('stat_name', 1))} AS first_name,
             {clean_sql(token_sql('stat_name', 2))} AS last_name FROM batting_lines) b
LEFT JOIN xw x ON b.mlb_id = x.mlb_id"""

APPEARANCE_SCORES_SQL = f"WITH {_HOLDS} SELECT * FROM appearances"
HOLDS_SQL = f"WITH {_HOLDS} SELECT * FROM hold_set"

TEAM_SEARCH_OTTER_SQL = """
SELECT league_id, 'otter' AS term,
       arg_max(team_id, team_ord) FILTER (WHERE contains(lower(team_name), 'otter')) AS team_id
FROM teams GROUP BY league_id"""

TEAM_SEARCH_BATCH_SQL = """
WITH terms AS (
  SELECT DISTINCT league_id, upper(string_split(team_name, ' ')[-1]) AS term
  FROM teams WHERE contains(team_name, ' ')
)
SELECT t.league_id, t.term, arg_max(m.team_id, m.team_ord) AS team_id
FROM terms t LEFT JOIN teams m
  ON m.league_id = t.league_id AND contains(lower(m.team_name), lower(t.term))
GROUP BY t.league_id, t.term"""

CROSSWALK_DUPLICATE_IDS_SQL = f"""
SELECT mlb_id, count(*) AS n_rows, count(DISTINCT {unwrap_sql('wrapped_id')}) AS n_mapped_ids
FROM crosswalk WHERE mlb_id IS NOT NULL GROUP BY mlb_id HAVING count(*) > 1"""

STALE_CROSSWALK_IDS_SQL = f"""
SELECT mapped_id, mlb_id, count(*) AS n_rows
FROM (SELECT {unwrap_sql('wrapped_id')} AS mapped_id, mlb_id FROM crosswalk) x
WHERE mapped_id IS NOT NULL AND mapped_id NOT IN (SELECT player_id FROM players)
GROUP BY mapped_id, mlb_id"""

CROSSWALK_CONFLICTS_SQL = f"""
SELECT mapped_id, count(DISTINCT mlb_id) AS n_mlb_ids, list_sort(list(DISTINCT mlb_id)) AS mlb_ids
FROM (SELECT {unwrap_sql('wrapped_id')} AS mapped_id, mlb_id FROM crosswalk) x
WHERE mapped_id IS NOT NULL AND mlb_id IS NOT NULL
GROUP BY mapped_id HAVING count(DISTINCT mlb_id) >= 2"""

ROSTER_FETCH_GAPS_SQL = """
WITH present AS (
  SELECT DISTINCT s.league_id, s.team_id, s.day_period FROM roster_slots s
  SEMI JOIN teams t ON s.league_id = t.league_id AND s.team_id = t.team_id
), spans AS (
  SELECT league_id, team_id, min(day_period) AS lo, max(day_period) AS hi FROM present GROUP BY ALL
)
SELECT s.league_id, s.team_id, d.day_period
FROM spans s JOIN (SELECT DISTINCT day_period FROM calendar) d ON d.day_period BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.league_id = s.league_id AND p.team_id = s.team_id
                  AND p.day_period = d.day_period)"""

REPEATED_SNAPSHOTS_SQL = """
SELECT league_id, day_period, team_id, max(n) AS copies, count(DISTINCT slot_no) AS slots
FROM (SELECT *, count(*) AS n FROM roster_slots GROUP BY ALL)
GROUP BY league_id, day_period, team_id HAVING max(n) > 1"""

ROSTER_STATUS_VALUES_SQL = """
SELECT status, count(DISTINCT (league_id, day_period, team_id, slot_no)) AS slots,
       CASE WHEN status = 'ACTIVE' THEN 1 ELSE 0 END AS counted_active
FROM roster_slots GROUP BY status"""

UNKNOWN_ROSTER_PLAYERS_SQL = """
SELECT player_id, count(DISTINCT (league_id, day_period, team_id, slot_no)) AS slots,
       count(DISTINCT (league_id, day_period, team_id, slot_no)) FILTER (WHERE status = 'ACTIVE')
         AS active_slots,
       count(DISTINCT league_id) AS leagues
FROM roster_slots WHERE player_id NOT IN (SELECT player_id FROM players) GROUP BY player_id"""

DIRECTORY_NAMESAKES_SQL = f"""
SELECT lower({fold_sql('roster_name')}) AS folded_name, count(*) AS n_players,
       list_sort(list(player_id)) AS player_ids
FROM players WHERE roster_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

FEED_DAY_COUNTS_SQL = """
SELECT c.cal_date,
  (SELECT count(*) FROM batting_lines b WHERE b.stat_date = c.cal_date) AS batting_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM batting_lines) b WHERE b.stat_date = c.cal_date)
    AS batting_distinct,
  (SELECT count(*) FROM pitching_lines p WHERE p.stat_date = c.cal_date) AS pitching_rows,
  (SELECT count(*) FROM pitches x WHERE x.game_date = c.cal_date) AS pitch_rows
FROM calendar c"""

UNSCORED_HOLD_CANDIDATES_SQL = """
SELECT stat_date, stat_name, mlb_id, date_text, game_date,
  CASE WHEN game_date IS NULL THEN 'no_date' WHEN mlb_id IS NULL THEN 'no_id' ELSE 'no_pitches' END
    AS reason
FROM (SELECT *, CAST(try_strptime(date_text, '%b %d, %Y') AS DATE) AS game_date FROM pitching_lines) p
WHERE GS = 0 AND W IS NULL AND SV IS NULL AND (CASE WHEN isnan(IP) THEN NULL ELSE IP END) >= 0.1
  AND (game_date IS NULL OR mlb_id IS NULL OR NOT EXISTS (
    SELECT 1 FROM pitches x WHERE x.pitcher = p.mlb_id AND x.game_date = p.game_date))"""

def _with_both(select: str) -> str:
    bat_ctes = LINKED_BATTING_CTES.replace("WITH ", "", 1).replace(_SLOTS.strip(), "", 1)
    return (
        LINKED_PITCHING_CTES + ",\n" + bat_ctes.lstrip(" ,\n")
        + """,
linked_all AS (
  SELECT league_id, day_period, team_id, slot_no, 'batter' AS role, player_id, position, roster_name,
         stat_date, stat_name, mlb_id, match_name, unmapped FROM linked_bat
  UNION ALL
  SELECT league_id, day_period, team_id, slot_no, 'pitcher', player_id, position, roster_name,
         stat_date, stat_name, mlb_id, match_name, unmapped FROM linked_pitch_hld
)
""" + select
    )


LINKAGE_COVERAGE_SQL = _with_both("""
SELECT league_id, day_period, count(*) AS active_slots, sum(by_id) AS by_id, sum(by_name) AS by_name,
       sum(unlinked) AS unlinked
FROM (SELECT league_id, day_period, team_id, slot_no,
             max(CASE WHEN stat_date IS NOT NULL AND unmapped = 0 THEN 1 ELSE 0 END) AS by_id,
             max(CASE WHEN stat_date IS NOT NULL AND unmapped = 1 THEN 1 ELSE 0 END) AS by_name,
             min(CASE WHEN stat_date IS NULL THEN 1 ELSE 0 END) AS unlinked
      FROM linked_all GROUP BY ALL)
GROUP BY league_id, day_period""")

UNLINKED_ACTIVE_SLOTS_SQL = _with_both("""
SELECT league_id, day_period, team_id, slot_no, role, player_id, position, roster_name
FROM linked_all WHERE stat_date IS NULL""")

NAME_MATCHED_LINKS_SQL = _with_both("""
SELECT league_id, day_period, team_id, slot_no, role, player_id, roster_name, stat_date, stat_name,
       mlb_id, match_name
FROM linked_all WHERE stat_date IS NOT NULL AND unmapped = 1""")

MULTI_LINE_SLOTS_SQL = _with_both("""
SELECT league_id, day_period, team_id, slot_no, role, stat_date, count(*) AS n_rows,
       count(DISTINCT stat_name) AS n_names, count(DISTINCT mlb_id) AS n_ids
FROM linked_all WHERE stat_date IS NOT NULL
GROUP BY league_id, day_period, team_id, slot_no, role, stat_date HAVING count(*) > 1""")

LINKED_SLOT_PARTITION_CHECK_SQL = _with_both("""
, counts AS (
  SELECT r.league_id, r.day_period, r.team_id, r.slot_no,
         (SELECT count(*) FROM linked_bat b WHERE b.league_id = r.league_id AND b.day_period = r.day_period
            AND b.team_id = r.team_id AND b.slot_no = r.slot_no) AS bat_rows,
         (SELECT count(*) FROM linked_pitch_hld p WHERE p.league_id = r.league_id
            AND p.day_period = r.day_period AND p.team_id = r.team_id AND p.slot_no = r.slot_no) AS pitch_rows
  FROM role_slots r
)
SELECT * FROM counts WHERE (bat_rows > 0) = (pitch_rows > 0)""".replace(", counts AS", "SELECT * FROM (WITH counts AS", 1) + ")")

LANDED_BATTING_CSV_SQL = f"SELECT stat_date, stat_name, mlb_id, {BAT_COUNTS} FROM batting_lines"

LINKED_BATTING_MATCHED_SQL = LINKED_BATTING_CTES + "\nSELECT * FROM linked_bat WHERE stat_date IS NOT NULL"
LINKED_PITCHING_MATCHED_SQL = LINKED_PITCHING_CTES + "\nSELECT * FROM linked_pitch_hld WHERE stat_date IS NOT NULL"
WEEKLY_BATTING_MATCHED_SQL = (
    LINKED_BATTING_CTES + "," + _bat_totals("stat_date IS NOT NULL", "week_period") + _bat_card("week_period")
)
WEEKLY_PITCHING_MATCHED_SQL = (
    LINKED_PITCHING_CTES + "," + _pitch_totals("stat_date IS NOT NULL", "week_period") + _pitch_card("week_period")
)
