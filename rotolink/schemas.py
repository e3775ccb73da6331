"""Declared schemas of the landed input tables.

Readers always bind these schemas instead of inferring types, so a landed file
with a missing or retyped column fails loudly rather than shifting data.
"""

CALENDAR = "cal_date DATE, day_period INT, week_period INT"

TEAMS = "team_id STRING, league_id STRING, team_name STRING, team_ord INT"

PLAYERS = (
    "player_id STRING, roster_name STRING, rotowire_id STRING, "
    "stats_inc_id STRING, sport_radar_id STRING"
)

ROSTER_SLOTS = (
    "league_id STRING, day_period INT, team_id STRING, slot_no INT, player_id STRING, "
    "position STRING, status STRING, fetched_at TIMESTAMP_NTZ"
)

CROSSWALK = (
    "idplayer STRING, player_name STRING, birth_date DATE, wrapped_id STRING, "
    "mlb_id BIGINT, active STRING"
)

BATTING_LINES = (
    "stat_date DATE, stat_name STRING, age INT, team STRING, mlb_id BIGINT, "
    "PA INT, AB INT, R INT, H INT, doubles INT, triples INT, HR INT, RBI INT, "
    "BB INT, HBP INT, SH INT, SB INT, loaded_at TIMESTAMP_NTZ"
)

PITCHING_LINES = (
    "stat_date DATE, stat_name STRING, date_text STRING, team STRING, mlb_id BIGINT, "
    "GS INT, W INT, L INT, SV INT, IP DOUBLE, H INT, ER INT, BB INT, SO INT, HR INT, "
    "loaded_at TIMESTAMP_NTZ"
)

PITCHES = (
    "game_pk BIGINT, game_date DATE, pitcher BIGINT, batter BIGINT, at_bat_number INT, "
    "pitch_number INT, inning INT, inning_topbot STRING, pitch_type STRING, "
    "release_speed DOUBLE, release_spin_rate INT, pfx_x DOUBLE, pfx_z DOUBLE, "
    "plate_x DOUBLE, plate_z DOUBLE, zone INT, launch_speed DOUBLE, launch_angle INT, "
    "description STRING, events STRING, des STRING, fld_score INT, bat_score INT, "
    "post_fld_score INT, post_bat_score INT, loaded_at TIMESTAMP_NTZ"
)

TABLES = {
    "calendar": CALENDAR,
    "teams": TEAMS,
    "players": PLAYERS,
    "roster_slots": ROSTER_SLOTS,
    "crosswalk": CROSSWALK,
    "batting_lines": BATTING_LINES,
    "pitching_lines": PITCHING_LINES,
    "pitches": PITCHES,
}

# Slot key: one roster item of one team in one day period.
SLOT_KEY = ["league_id", "day_period", "team_id", "slot_no"]
# Team key used by the scorecards.
TEAM_KEY = ["league_id", "team_id", "team_name"]

BATTING_COUNTS = ["PA", "AB", "R", "H", "doubles", "triples", "HR", "RBI", "BB", "HBP", "SH", "SB"]
PITCHING_COUNTS = ["GS", "W", "SV", "IP", "H", "ER", "BB", "SO", "HR"]
