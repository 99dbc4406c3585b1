"""Profile lookups and the search for a day's first item, with services that answer from local data."""

import json

from dayforge.plans.lake import Lake
from dayforge.plans.lookups import ask_one_by_one, find_day_starts, look_up_new_authors
from tests import fixtures as fx


def test_new_authors_are_asked_for_until_they_are_found(spark, tmp_path):
    """Made-up profiles in files, one folder a day; every question leaves a line in a log."""
    profiles = {"2024-01-15": {"ann": {"karma": 5, "created": fx.T0}}, "2024-01-16": {"ann": {"karma": 9}, "dan": {"karma": None}}, "2024-01-17": {"eve": {"karma": 1}}}
    log = tmp_path / "asked"
    log.mkdir()

    def service(names, day):
        def fetch(name):
            with open(log / f"{day} {name}", "a") as fh:
                fh.write("asked\n")
            if name == "bad":
                raise OSError("made-up failure")
            return json.loads(json.dumps(profiles[day].get(name)))

        return ask_one_by_one(fetch)(names, day)

    posts = {"2024-01-15": ["ann", "ann", "bob", "dan", "bad", None], "2024-01-16": ["ann", "dan", "Eve"], "2024-01-17": ["dan", "eve", "Eve"]}
    authors = spark.createDataFrame([(day, name) for day, names in posts.items() for name in names], "date string, username string")
    lake = Lake(spark, str(tmp_path / "lake"), stored_posts=fx.empty_posts(spark), stored_users=fx.stored_users(spark))
    found = sorted(map(tuple, look_up_new_authors(lake, authors, service, list(posts)).collect()))
    assert found == [
        ("2024-01-15", "ann", True, 5, "2024-01-15T00:00:00Z"), ("2024-01-15", "bad", False, None, None), ("2024-01-15", "dan", False, None, None),
        ("2024-01-16", "Eve", False, None, None), ("2024-01-16", "dan", True, None, None),
        ("2024-01-17", "Eve", False, None, None), ("2024-01-17", "eve", True, 1, None),
    ]
    again = look_up_new_authors(lake, authors, service, list(posts))
    assert sorted(map(tuple, again.collect())) == found
    assert {p.name: p.read_text() for p in log.iterdir()} == {f"{day} {name}": "asked\n" for day, name, *_ in found}
    users = [r.username for r in lake.read_users().where("platform = 'HackerNews'").collect()]
    assert sorted(users) == ["ann", "bob", "dan", "eve"]


class Items:
    def __init__(self, times):
        self.times, self.asked = times, 0

    def id_range(self):
        return (min(self.times), max(self.times)) if self.times else None

    def latest_times(self, ids):
        self.asked += len(ids)
        return [max((t for i, t in self.times.items() if i <= n), default=None) for n in ids]


def test_day_starts_are_found_with_few_questions(spark):
    day = 86_400
    # Long gaps between ids, a day without items, and an id whose time is earlier than that of the one before.
    times = {7: fx.T0 - day, 10_000_000: fx.T0 - 5, 10_000_001: fx.T0, 10_000_009: fx.T0 + 60, 10_000_010: fx.T0 + 30, 2_000_000_000: fx.T0 + 2 * day + 1}
    days = ["2024-01-14", "2024-01-15", "2024-01-16", "2024-01-17", "2024-01-18"]
    service = Items(times)
    found = {r.date: (r.first_id, r.lookups) for r in find_day_starts(spark, service, days).collect()}
    assert [found[d][0] for d in days] == [7, 10_000_001, 2_000_000_000, 2_000_000_000, None]
    assert max(lookups for _, lookups in found.values()) <= 40 and service.asked <= 5 * 40
    assert [r.first_id for r in find_day_starts(spark, Items({}), days).collect()] == [None] * 5
