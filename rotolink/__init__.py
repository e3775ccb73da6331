"""rotolink: fantasy-baseball roster-to-stat linkage and team scoring on Spark.

The library links the active players of many fantasy leagues to their daily
batting and pitching lines (by feed id through a public crosswalk, or by a
cleaned name when no id is known), derives innings, quality starts and holds,
and builds team scorecards for any day, week or the whole season.

Every job is a DataFrame -> DataFrame function; league, day period and team are
key columns, so one job covers all leagues and periods at once.
"""

__version__ = "0.1.0"
