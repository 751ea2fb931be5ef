"""Small trial bundles built in the tests."""

from __future__ import annotations

from seedbank.trials import SCHEMAS, TRIAL_TABLES, Trials


def make_trials(spark, **rows) -> Trials:
    """A bundle from lists of tuples per table (keyword = table name without 'germ_')."""
    tables = {}
    for name in TRIAL_TABLES:
        data = rows.get(name.removeprefix("germ_"), [])
        tables[name] = spark.createDataFrame(data, SCHEMAS[name])
    return Trials.from_tables(tables)


def treatment(id, start_day, control=False, test_id=1, moisture="H2O", day_length=12, day_temp=20, night_temp=10):
    if day_length == 24:
        night_temp = None
    return (id, test_id, control, start_day, moisture, "paper", day_length, "cool white", day_temp, night_temp, None)


def branching(spark, **extra) -> Trials:
    """The branching trial: one test, six treatments, a split after treatment 2 and a control."""
    rows = dict(
        test=[(1, None, None)],
        moisture=[("H2O", None)],
        substrate=[("paper", None)],
        light=[("cool white", None)],
        treatment=[
            treatment(1, 10, day_length=24, day_temp=1),
            treatment(2, 11, day_temp=2, night_temp=3),
            treatment(3, 12, day_temp=3, night_temp=4),
            treatment(4, 13, day_temp=5, night_temp=6),
            treatment(5, 13, day_length=24, day_temp=7),
            treatment(6, 11, control=True, day_length=23, day_temp=8, night_temp=9),
        ],
        inventory=[(1, 1, 5), (2, 1, 5)],
        transfer=[(1, 1, 2, 5), (1, 2, 3, 4), (1, 2, 4, 1), (1, 3, 5, 0)],
        count=[(1, 11, 4, 0)],
    )
    for key, value in extra.items():
        rows[key] = value
    return make_trials(spark, **rows)


def seasonal(spark) -> Trials:
    """The seasonal trial: four controls and two six-step chains of 50 seeds each."""
    temps = {5: (5, None), 15: (15, 6), 20: (20, 10), 25: (25, 15)}

    def regime(day):
        d, n = temps[day]
        return dict(day_length=24 if n is None else 12, day_temp=d, night_temp=n)

    tr = []
    for i, t in enumerate((5, 15, 20, 25), start=1):
        tr.append(treatment(i, 0, control=True, **regime(t)))
    winter = (5, 15, 20, 25, 20, 15)
    summer = (25, 20, 15, 5, 15, 20)
    for j, t in enumerate(winter):
        tr.append(treatment(5 + j, 28 * j, **regime(t)))
    for j, t in enumerate(summer):
        tr.append(treatment(11 + j, 28 * j, **regime(t)))
    inventory = [(1, i, 50) for i in (1, 2, 3, 4, 5, 11)]
    transfer = [(1, i, i + 1, 50) for i in range(5, 10)] + [(1, i, i + 1, 50) for i in range(11, 16)]
    counts = []
    for i in (1, 2, 3, 4):
        counts += [(i, d, 0, 0) for d in range(14, 169, 14)]
    for i in range(5, 17):
        start = tr[i - 1][3]
        counts += [(i, start + 14, 0, 0), (i, start + 28, 0, 0)]
    return make_trials(
        spark,
        test=[(1, "seasonal trial", None)],
        moisture=[("H2O", None)],
        substrate=[("paper", None)],
        light=[("cool white", None)],
        treatment=tr,
        inventory=inventory,
        transfer=transfer,
        count=counts,
    )
