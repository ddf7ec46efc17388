"""The options of relational reads, checked on a reader that only records them."""

from __future__ import annotations

from types import SimpleNamespace

from storeroll.sources import jdbc


class Reader:
    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, **options):
        self.calls.append((table, options))
        return SimpleNamespace(first=lambda: {"lo": 5, "hi": 9}, select=lambda *columns: columns)


def test_times_stay_without_zone_and_rows_come_in_portions():
    reader = Reader()
    columns = jdbc.read_jdbc_table(SimpleNamespace(read=reader), "jdbc:x", "event_log", ["id", "time"], {"user": "u"}, "id", 4)
    assert columns == ("id", "time")
    for _, options in reader.calls:
        assert options["properties"] == {"preferTimestampNTZ": "true", "fetchsize": "10000", "user": "u"}
    table, options = reader.calls[-1]
    assert (table, options["column"], options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("event_log", "id", 5, 10, 4)


def test_entries_are_split_by_file():
    assert jdbc.SPLIT_COLUMNS["filesetentry"] == "originalfile"
