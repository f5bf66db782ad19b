"""Strengths of kings on made-up battles: they must solve the equations that define them."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import Observation
from pyspark.sql import functions as F

from compare import write_tables
from tessera.plans.king_strength import battles_king_strength, decided, king_strength
from tessera.schemas import BATTLES

RESULTS = "winner string, loser string, n long"


def solve(results):
    """Strengths by bisection, one king after the other, until none changes any more."""
    wins, met = Counter(), {}
    for winner, loser, n in results:
        wins[winner] += n
        for a, b in ((winner, loser), (loser, winner)):
            met.setdefault(a, Counter())[b] += n
    logs, change = dict.fromkeys(met, 0.0), 1.0
    while change > 1e-7:
        change = 0.0
        for king, others in met.items():
            low, high = -30.0, 30.0
            while high - low > 1e-10:
                s = (low + high) / 2
                expected = 2 / (1 + math.exp(-s)) + sum(n / (1 + math.exp(logs[o] - s)) for o, n in others.items())
                low, high = (s, high) if expected < wins[king] + 1 else (low, s)
            change, logs[king] = max(change, abs(low - logs[king])), low
    return {king: math.exp(s) for king, s in logs.items()}


def check(spark, work, results):
    got = {r.king: r for r in king_strength(spark.createDataFrame(results, RESULTS), str(work)).collect()}
    want = solve(results)
    assert got.keys() == want.keys()
    for king, strength in want.items():
        assert abs(got[king].strength / strength - 1) < 0.01, king
        assert got[king].wins == sum(n for winner, _, n in results if winner == king)
        assert got[king].battles == sum(n for winner, loser, n in results if king in (winner, loser))


def test_strengths_solve_their_equations(spark, tmp_path):
    rng = random.Random(3)
    power = {f"king {i}": math.exp(rng.gauss(0, 1)) for i in range(12)}
    counts = Counter()
    for _ in range(1500):
        a, b = rng.sample(sorted(power), 2)
        counts[(a, b) if rng.random() < power[a] / (power[a] + power[b]) else (b, a)] += 1
    check(spark, tmp_path / "one", [(a, b, n) for (a, b), n in counts.items()])


def test_groups_that_never_met_and_kings_who_never_lost(spark, tmp_path):
    check(spark, tmp_path, [("a", "b", 40), ("b", "a", 25), ("c", "a", 5), ("x", "y", 30), ("y", "z", 9), ("z", "x", 1), ("p", "", 1)])


def test_swapped_sides_change_nothing_and_odd_rows_are_left_out(spark, tmp_path):
    names = BATTLES.fieldNames()

    def row(number, attacker, defender, outcome):
        values = dict.fromkeys(names) | {"battle_number": number, "attacker_king": attacker, "defender_king": defender,
                                         "attacker_outcome": outcome, "year": number}
        return tuple(values[name] for name in names)

    rows = [row(1, "Roan", "Jorrel", "win"), row(2, "Jorrel", "Roan ", "loss"), row(3, "Roan", "Bren", "loss"),
            row(4, "Roan", "ROAN", "win"), row(5, None, "Bren", "win"), row(6, "Bren", "Jorrel", None), row(7, "Bren", None, "loss")]
    folder = write_tables(spark, tmp_path / "a", battle_records=(rows, BATTLES))
    swapped = [row(r[names.index("battle_number")], r[names.index("defender_king")], r[names.index("attacker_king")],
                   {"win": "loss", "loss": "win"}.get(r[names.index("attacker_outcome")])) for r in rows]
    other = write_tables(spark, tmp_path / "b", battle_records=(swapped, BATTLES))
    first, second = ({r.king: (r.battles, r.wins, round(r.strength, 6)) for r in battles_king_strength(spark, f).collect()}
                     for f in (folder, other))
    assert first == second and {king: r[:2] for king, r in first.items()} == {"Roan": (3, 2), "Jorrel": (2, 0), "Bren": (1, 1)}


def test_strengths_in_a_session_that_has_observed_metrics(spark, tmp_path):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    check(spark, tmp_path, [("a", "b", 4), ("b", "a", 2)])


def test_no_battles(spark, tmp_path):
    none = spark.createDataFrame([], BATTLES)
    found = king_strength(decided(none), str(tmp_path))
    assert found.columns == ["king", "battles", "wins", "strength"] and found.count() == 0
