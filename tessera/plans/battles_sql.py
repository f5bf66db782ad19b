"""Reference SQL (DuckDB dialect) for the battle-table jobs in :mod:`tessera.plans.battles`."""

_COLUMNS = ("name, year, battle_number, attacker_king, defender_king, attacker_1, attacker_2, "
            "attacker_3, attacker_4, defender_1, defender_2, defender_3, defender_4, "
            "attacker_outcome, battle_type, major_death, major_capture, attacker_size, "
            "defender_size, attacker_commander, defender_commander, summer, location, region, "
            "note")
_CONTENT = ", ".join(c for c in _COLUMNS.split(", ") if c != "battle_number")

BATTLES_TABLE_SCAN = f"SELECT {_COLUMNS} FROM battle_records"

BATTLES_CSV_LOAD = BATTLES_TABLE_SCAN

BATTLES_TYPED_SCAN = ("SELECT battle_number, year, attacker_king, defender_king "
                      "FROM battle_records")

BATTLES_PREVIEW = f"""SELECT battle_number, {_CONTENT} FROM battle_records
ORDER BY battle_number LIMIT 20"""

BATTLES_DESCRIBE = """SELECT battle_number,
  'Battle Number ' || CAST(battle_number AS VARCHAR) || ' was defended by '
    || coalesce(defender_king, 'null') || '.' AS description
FROM battle_records"""

BATTLES_BY_ATTACKER = """SELECT attacker_king, count(*) AS battles FROM battle_records
GROUP BY attacker_king"""

BATTLES_BY_DEFENDER = """SELECT defender_king, count(*) AS battles FROM battle_records
GROUP BY defender_king"""

BATTLES_TOP_ATTACKERS = """SELECT CAST(row_number() OVER (ORDER BY battles DESC,
    attacker_king ASC NULLS LAST) AS INTEGER) AS rank, attacker_king, battles
FROM (SELECT attacker_king, count(*) AS battles FROM battle_records GROUP BY 1) t
ORDER BY battles DESC, attacker_king ASC NULLS LAST LIMIT 10"""

BATTLES_TOP_DEFENDERS = """SELECT CAST(row_number() OVER (ORDER BY battles DESC,
    defender_king ASC NULLS LAST) AS INTEGER) AS rank, defender_king, battles
FROM (SELECT defender_king, count(*) AS battles FROM battle_records GROUP BY 1) t
ORDER BY battles DESC, defender_king ASC NULLS LAST LIMIT 10"""

_SIDES = """(SELECT 'attacker' AS side, attacker_king AS king FROM battle_records
  UNION ALL SELECT 'defender', defender_king FROM battle_records)"""

BATTLES_REPORT = f"""SELECT side, CAST(rank AS INTEGER) AS rank, king, battles FROM (
  SELECT side, king, battles, row_number() OVER (PARTITION BY side
      ORDER BY battles DESC, king ASC NULLS LAST) AS rank
  FROM (SELECT side, king, count(*) AS battles FROM {_SIDES} s GROUP BY side, king) c) r
WHERE rank <= 10"""

BATTLES_LIMIT_THEN_SORT = f"""SELECT side, CAST(row_number() OVER (PARTITION BY side
    ORDER BY battles DESC, king ASC NULLS LAST) AS INTEGER) AS position, king, battles
FROM (SELECT side, king, battles, row_number() OVER (PARTITION BY side
        ORDER BY king ASC NULLS LAST) AS pick
      FROM (SELECT side, king, count(*) AS battles FROM {_SIDES} s GROUP BY side, king) c) p
WHERE pick <= 10"""

BATTLES_KING_INVOLVEMENT = """SELECT king,
  count(*) FILTER (WHERE role = 'a') AS as_attacker,
  count(*) FILTER (WHERE role = 'd') AS as_defender,
  count(*) AS total,
  count(*) FILTER (WHERE role = 'a' AND both_sides) AS both_sides
FROM (SELECT attacker_king AS king, 'a' AS role,
             coalesce(attacker_king = defender_king, false) AS both_sides FROM battle_records
      UNION ALL SELECT defender_king, 'd', false FROM battle_records) r
WHERE king IS NOT NULL GROUP BY king"""

BATTLES_ATTACKER_OUTCOMES = """SELECT attacker_king, count(*) AS battles,
  count(*) FILTER (WHERE attacker_outcome = 'win') AS wins,
  count(*) FILTER (WHERE attacker_outcome = 'loss') AS losses,
  count(*) FILTER (WHERE attacker_outcome IS NULL
                   OR attacker_outcome NOT IN ('win', 'loss')) AS unknown
FROM battle_records GROUP BY attacker_king"""

BATTLES_COMMANDER_COUNTS = """SELECT side, commander, count(*) AS battles FROM (
  SELECT DISTINCT side, battle_number, trim(piece, ' ') AS commander FROM (
    SELECT 'attacker' AS side, battle_number,
           unnest(string_split(attacker_commander, ',')) AS piece FROM battle_records
    UNION ALL
    SELECT 'defender', battle_number, unnest(string_split(defender_commander, ','))
    FROM battle_records) s
  WHERE trim(piece, ' ') <> '') d
GROUP BY side, commander"""

BATTLES_DUPLICATE_ENTRIES = f"""SELECT battle_number, first_number FROM (
  SELECT battle_number,
         min(battle_number) OVER (PARTITION BY {_CONTENT}) AS first_number,
         count(*) OVER (PARTITION BY {_CONTENT}) AS copies
  FROM battle_records) t
WHERE copies > 1"""

BATTLES_PROJECT = BATTLES_TYPED_SCAN

_SPELLINGS = """(SELECT lower(name) AS king, name, row_number() OVER (PARTITION BY lower(name)
    ORDER BY n DESC, name) AS place
  FROM (SELECT trim(king, ' ') AS name, count(*) AS n FROM {sides} s WHERE king IS NOT NULL GROUP BY 1) c)
""".format(sides=_SIDES)

BATTLES_CLEAN_TABLE = f"""SELECT {_COLUMNS.replace("battle_number", "min(battle_number) AS battle_number")}
FROM (SELECT b.* REPLACE (a.name AS attacker_king, d.name AS defender_king) FROM battle_records b
  LEFT JOIN {_SPELLINGS} a ON a.place = 1 AND a.king = lower(trim(b.attacker_king, ' '))
  LEFT JOIN {_SPELLINGS} d ON d.place = 1 AND d.king = lower(trim(b.defender_king, ' '))) u
GROUP BY {_CONTENT}"""

_HOUSES = f"""(SELECT DISTINCT battle_number, side, trim(house, ' ') AS house FROM (
    SELECT battle_number, 'a' AS side, unnest([attacker_1, attacker_2, attacker_3, attacker_4]) AS house
    FROM ({BATTLES_CLEAN_TABLE}) c
    UNION ALL
    SELECT battle_number, 'd', unnest([defender_1, defender_2, defender_3, defender_4])
    FROM ({BATTLES_CLEAN_TABLE}) c) h
  WHERE trim(house, ' ') <> '')"""

BATTLES_HOUSE_RELATIONS = f"""SELECT l.house AS house_a, r.house AS house_b,
  count(DISTINCT l.battle_number) FILTER (WHERE l.side = r.side) AS allied,
  count(DISTINCT l.battle_number) FILTER (WHERE l.side <> r.side) AS opposed
FROM {_HOUSES} l JOIN {_HOUSES} r ON l.battle_number = r.battle_number AND l.house < r.house
GROUP BY 1, 2"""
