"""Reporting lines against a walk up from every person, and the fairness of a model's flags."""

import random

import pytest
from attriscope.operators.reporting import reporting_line_risk


def _walked(people: list[tuple]) -> dict:
    """What stands below each manager, by following every line upwards."""
    by_key = {(p[0], p[1]): p for p in people}
    found = {}
    for company, name, boss, status, tier, probability in people:
        steps, seen, key = 0, {(company, name)}, (company, boss and boss.strip())
        while key in by_key and key not in seen:
            steps += 1
            seen.add(key)
            if status == "Active" and by_key[key][3] == "Active":
                found.setdefault(key, []).append((steps, tier, probability))
            key = (company, by_key[key][2] and by_key[key][2].strip())
    return {k: (sum(s == 1 for s, _, _ in v), len(v), sum(t == "High" for _, t, _ in v), sum(t == "Medium" for _, t, _ in v),
                round(sum(p for _, _, p in v) / len(v), 9), max(s for s, _, _ in v)) for k, v in found.items()}


def _person(company, name, boss, status="Active", tier="High"):
    return company, name, boss, status, tier if status == "Active" else None, 0.8 if status == "Active" else None


@pytest.mark.parametrize("seed", range(3))
def test_lines_of_any_shape_equal_a_walk_upwards(spark, seed):
    draw = random.Random(seed)
    people = [_person(1, f"E{i}", draw.choice([None, "nobody", *[f" E{draw.randrange(40)}"] * 12]),
                      draw.choice(["Active", "Active", "Resigned"]), draw.choice(["High", "Medium", "Low"])) for i in range(40)]
    # A long line, a circle with people below it, somebody who reports to themselves, and two who are alone in a circle.
    people += [_person(2, f"L{i}", f"L{i + 1}") for i in range(12)]
    people += [_person(3, "A", "B"), _person(3, "B", "C", "Resigned"), _person(3, "C", "A"), _person(3, "D", "A"),
               _person(3, "E", "D"), _person(3, "S", "S"), _person(3, "T", "S"), _person(4, "X", "Y"), _person(4, "Y", "X")]
    frame = spark.createDataFrame(people, "company_id long, employee_id string, manager_id string, status string, "
                                  "risk_category string, attrition_probability double")
    got = {(r.company_id, r.employee_id): (*r[2:6], round(r.mean_probability, 9), r.levels)
           for r in reporting_line_risk(frame).collect()}
    assert got == _walked(people)
    assert reporting_line_risk(frame.where("company_id = 9")).count() == 0
