"""Battle-table jobs on hand-built rows: NULL groups, ties, exact text, CSV quoting."""

from __future__ import annotations

import os

import pytest

from compare import write_tables
from tessera.plans import battles as b
from tessera.schemas import BATTLES
from tessera.sources.battles_csv import load_battles_csv


def row(number, attacker, defender, **extra):
    values = {f.name: None for f in BATTLES.fields}
    values.update(battle_number=number, attacker_king=attacker, defender_king=defender, **extra)
    return tuple(values[f.name] for f in BATTLES.fields)


@pytest.fixture
def folder(spark, tmp_path):
    # Made-up battles with NULL kings, trailing blanks, case variants and copies.
    rows = [row(1, "Roan", "Jorrel", attacker_outcome="win",
                attacker_commander="A, B, A", defender_commander=" C ,, D"),
            row(2, "Roan", None, attacker_outcome="loss", attacker_commander="A"),
            row(3, "Roan ", "Roan ", attacker_outcome=None),
            row(4, None, "Roan"),
            row(5, None, None, attacker_outcome="draw"),
            row(6, "ROAN", "Jorrel"),
            row(7, "Bren", "Jorrel"),
            row(8, "Bren", "Jorrel", name="Copy", year=3),
            row(9, "Bren", "Jorrel", name="Copy", year=3),
            row(10, "Sarn", "Jorrel")]
    return write_tables(spark, tmp_path, battle_records=(rows, BATTLES))


def test_counts_keep_null_and_exact_text(spark, folder):
    got = {r[0]: r[1] for r in b.battles_by_attacker(spark, folder).collect()}
    assert got == {"Roan": 2, "Roan ": 1, None: 2, "ROAN": 1, "Bren": 3, "Sarn": 1}


def test_top_attackers_null_last_in_ties(spark, folder):
    rows = [tuple(r) for r in b.battles_top_attackers(spark, folder, n=3).collect()]
    assert rows == [(1, "Bren", 3), (2, "Roan", 2), (3, None, 2)]


def test_limit_then_sort_picks_by_king_first(spark, folder):
    rows = [tuple(r) for r in b.battles_limit_then_sort(spark, folder, n=2).collect()
            if r["side"] == "attacker"]
    assert rows == [("attacker", 1, "Bren", 3), ("attacker", 2, "ROAN", 1)]


def test_describe_writes_null(spark, folder):
    got = {r[0]: r[1] for r in b.battles_describe(spark, folder).collect()}
    assert got[2] == "Battle Number 2 was defended by null."
    assert got[3] == "Battle Number 3 was defended by Roan ."


def test_involvement_counts_both_sides_twice(spark, folder):
    got = {r["king"]: tuple(r)[1:] for r in b.battles_king_involvement(spark, folder).collect()}
    assert got["Roan "] == (1, 1, 2, 1)
    assert got["Roan"] == (2, 1, 3, 0)
    assert None not in got


def test_outcomes_add_up(spark, folder):
    for r in b.battles_attacker_outcomes(spark, folder).collect():
        assert r["wins"] + r["losses"] + r["unknown"] == r["battles"]


def test_commanders_trimmed_and_counted_once_per_battle(spark, folder):
    got = {(r[0], r[1]): r[2] for r in b.battles_commander_counts(spark, folder).collect()}
    assert got == {("attacker", "A"): 2, ("attacker", "B"): 1, ("defender", "C"): 1,
                   ("defender", "D"): 1}


def test_duplicates_point_at_first_number(spark, folder):
    got = sorted(tuple(r) for r in b.battles_duplicate_entries(spark, folder).collect())
    assert got == [(8, 8), (9, 8)]


def test_typed_scan_fails_on_missing_or_mistyped_column(spark, tmp_path):
    folder = write_tables(spark, tmp_path, battle_records=(
        [(1, "x", "y")], "battle_number bigint, attacker_king string, defender_king string"))
    with pytest.raises(ValueError, match="missing column year"):
        b.battles_typed_scan(spark, folder)
    other = tmp_path / "other"
    write_tables(spark, other, battle_records=(
        [(1, "1", "x", "y")],
        "battle_number bigint, year string, attacker_king string, defender_king string"))
    with pytest.raises(ValueError, match="column year is string"):
        b.battles_typed_scan(spark, str(other))


def test_csv_loader_keeps_quotes_blanks_and_empty_integers(spark, tmp_path):
    header = ",".join(BATTLES.fieldNames())
    # Made-up records covering quoted commas, doubled quotes, blanks and line breaks.
    records = [
        '"Fight at the ""Salt"" Mill",298,1,"Ova the Tall ",,,,,,,,,,win,pitched battle,'
        '1,0,,"4,000",,"Pell, Marn",1,"Salt Mill ",The Lowlands,""',
        'Siege,299,2,,Quill,,,,,,,,,,,,,,,,,,Tarn,,"line one\nline two"',
    ]
    path = os.path.join(str(tmp_path), "battles.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\n" + "\n".join(records))
    with pytest.raises(Exception):
        load_battles_csv(spark, path).collect()
    records[0] = records[0].replace('"4,000"', "4000")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\n" + "\n".join(records))
    rows = {r["battle_number"]: r for r in load_battles_csv(spark, path).collect()}
    first, second = rows[1], rows[2]
    assert first["name"] == 'Fight at the "Salt" Mill'
    assert first["attacker_king"] == "Ova the Tall " and first["defender_king"] is None
    assert first["defender_commander"] == "Pell, Marn" and first["attacker_size"] is None
    assert first["defender_size"] == 4000 and first["location"] == "Salt Mill "
    assert first["note"] == ""
    assert second["attacker_king"] is None and second["note"] == "line one\nline two"


def test_csv_folder_is_read_whole_and_checks_each_header(spark, tmp_path):
    names = BATTLES.fieldNames()
    record = lambda number: ",".join(str(number) if name == "battle_number" else "" for name in names)
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text(",".join(names) + "\n" + record(i) + "\n", encoding="utf-8")
    loaded = load_battles_csv(spark, str(tmp_path))
    assert sorted(r["battle_number"] for r in loaded.collect()) == [0, 1, 2]
    swapped = names[:3] + [names[4], names[3]] + names[5:]
    (tmp_path / "3.csv").write_text(",".join(swapped) + "\n" + record(3) + "\n", encoding="utf-8")
    with pytest.raises(Exception, match="(?i)header"):
        load_battles_csv(spark, str(tmp_path)).collect()


def test_preview_lists_the_first_twenty_by_number(spark, tmp_path):
    folder = write_tables(spark, tmp_path, battle_records=([row(n, "Roan", None) for n in range(25, 0, -1)], BATTLES))
    rows = b.battles_preview(spark, folder).collect()
    assert [r["battle_number"] for r in rows] == list(range(1, 21)) and len(rows[0]) == 25


def test_clean_table_and_house_relations(spark, tmp_path):
    # Made-up battles: kings in several spellings, one battle entered twice.
    rows = [row(1, "roan ", "Jorrel", attacker_1="X", defender_1="Y"),
            row(2, " Roan", "Jorrel", attacker_1="X", defender_1="Y"),
            row(3, "Roan", "JORREL", attacker_1="X", attacker_2=" Y ", attacker_3="X", defender_1="Y", defender_2=""),
            row(4, "Roan", None), row(5, "bo", "BO")]
    folder = write_tables(spark, tmp_path, battle_records=(rows, BATTLES))
    cleaned = b.battles_clean_table(spark, folder, out_fmt="orc", out=str(tmp_path / "clean"))
    kings = cleaned.select("battle_number", "attacker_king", "defender_king").orderBy("battle_number")
    assert [tuple(r) for r in kings.collect()] == [
        (1, "Roan", "Jorrel"), (3, "Roan", "Jorrel"), (4, "Roan", None), (5, "BO", "BO")]
    assert b.clean(cleaned).exceptAll(cleaned).count() == 0
    assert [tuple(r) for r in b.battles_house_relations(spark, folder).collect()] == [("X", "Y", 1, 2)]
    # The same jobs read another store.
    again = b.battles_house_relations(spark, folder, fmt="orc", options={"path": str(tmp_path / "clean")})
    assert [tuple(r) for r in again.collect()] == [("X", "Y", 1, 2)]
