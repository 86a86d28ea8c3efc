"""Generate a complete set of small, synthetic input tables covering edge cases for the tests."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fourfold.sources.sensor_layout import CHANNELS
from fourfold.sources.tables import SCHEMAS
from tests.support import INF, NAN, make_sensor_line

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_FILE_NAMES = ["a.txt", "A.txt", "sub dir/b+c%20=[1]*.txt", "_hidden", "", "käse.txt"]
_BIG_ID = 2**53 + 1


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    users = [*range(12), -5, _BIG_ID, _BIG_ID + 1]
    items = [*range(16), -_BIG_ID]
    words = [
        "the",
        "of",
        "été",
        "e\u0301te\u0301",
        "мир",
        "a\u200bb",
        "🌿",
        "ｚ",
        "end.",
        "end",
    ]
    tables = {
        "observation_lines": _assign_to_files(_make_observation_lines(rng), rng),
        "rating_lines": _assign_to_files(_make_rating_lines(rng), rng),
        "corpus_lines": _assign_to_files(_make_corpus_lines(rng, words), rng),
        "sensor_lines": _make_sensor_lines(rng),
        "observations": _make_observations(rng),
        "ratings": _make_ratings(rng, users, items),
        "sensor_readings": _make_sensor_readings(rng),
        "user_starts": [
            (user, rng.choice([0, 3, 7, 19])) for user in [*users[2:], 777]
        ],
        "item_starts": [(item, rng.choice([1, 2, 16])) for item in [*items[2:], 777]],
        "vector_starts": [
            _make_initial_vectors(rng, word) for word in [*words[1:], "rare", "absent"]
        ],
        "events": _make_events(),
        "documents": _make_documents(rng, words),
    }
    return _write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return _write_tables(output_dir, dict.fromkeys(SCHEMAS, ()))


def _write_tables(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _assign_to_files(lines: list[str], rng: random.Random) -> list[tuple]:
    return [
        (10**9 * i - 5, rng.choice(_FILE_NAMES), line) for i, line in enumerate(lines)
    ]


def _make_observation_lines(rng: random.Random) -> list[str]:
    groups = ["a", "A", " a", "", "é", "e\u0301", "\ufeffa", '"q']
    valid_values = ["1", "+2.5", " 3. ", ".5", "-1e2", "1E-2,note,more", "007", "-0"]
    invalid_values = [
        "",
        "NaN",
        "inf",
        "1e999",
        "2.5f",
        "0x10",
        "1 2",
        "\t1",
        "１",
        ".",
        "1e",
        "1\u2028",
    ]
    lines = [
        f"{rng.choice(groups)},{value}" for value in valid_values * 5 + invalid_values
    ]
    return [*lines, "", "group,value", "a;1", '"x, y",1', "a,1", "a,1"]


def _make_rating_lines(rng: random.Random) -> list[str]:
    pairs = (f"{rng.randrange(9)}::{rng.randrange(9)}" for _ in range(60))
    regular_lines = [f"{pair}::{rng.randint(1, 5)}" for pair in pairs]
    valid_edge_cases = [f"{_BIG_ID}::007::2.5::x", " +1 :: -2 :: 3 "]
    valid_edge_cases += [f"{2**63 - 1}::{-(2**63)}::1", "1::2::3:::"]
    invalid_lines = [
        "",
        "1::2",
        "1:2:3",
        "7.0::1::1",
        f"{2**63}::1::1",
        "1::2::NaN",
        "1:::2::3",
        "::1::2",
    ]
    return regular_lines + valid_edge_cases * 2 + invalid_lines


def _make_corpus_lines(rng: random.Random, words: list[str]) -> list[str]:
    def make_line(n_words: int) -> str:
        sampled_words = (
            rng.choice([str.lower, str.upper])(w) for w in rng.choices(words, k=n_words)
        )
        return "".join(
            word + rng.choice([" ", "  ", "\t", "\xa0", "\u3000"])
            for word in sampled_words
        )

    lines = [make_line(rng.randint(1, 8)) for _ in range(30)]
    return [
        *lines,
        make_line(60),
        "",
        " \t",
        "the rare of",
        "\ufeffthe of\u2028end\x85of",
        lines[0],
    ]


def _make_sensor_lines(rng: random.Random) -> list[tuple]:
    def make_valid_line(activity: int) -> str:
        return make_sensor_line(
            activity, [round(rng.gauss(activity, 1), 2) for _ in range(31)]
        )

    lines = [make_valid_line(activity) for activity in (0, 1, 1, 5, 24, 24, 99)]
    lines += [
        make_sensor_line("+01", heart_rate="NaN"),
        make_sensor_line(-3, elapsed="", hand_temp="1e2"),
    ]
    lines += [make_sensor_line(activity) for activity in ("1.0", 2**31, "NaN")]
    lines += [
        make_sensor_line(1, ankle_mag_z=value)
        for value in ("nan", "inf", "1e999", "", "1d")
    ]
    lines += [
        "",
        make_valid_line(1) + " ",
        make_valid_line(1)[:40],
        make_valid_line(1).replace(" ", "  ", 1),
    ]
    paths = [
        "s0/subject101.dat",
        "s1/subject101.dat",
        "mysubject007.dat",
        "subject3.dat",
    ]
    paths += ["Subject4.dat", "subject1234567890.dat", "subject5.dat/notes"]
    return [
        (i, *row)
        for i, row in enumerate((path, line) for path in paths for line in lines)
    ]


def _random_timestamp(rng: random.Random) -> datetime | None:
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(days=-9),
        timedelta(hours=-30),
    ]
    return rng.choice([None, *(datetime(2024, 11, 1) + offset for offset in offsets)])


def _make_observations(rng: random.Random) -> list[tuple]:
    rows = [(1, rng.choice(["a", "A", " a", ""]), rng.gauss(5, 2)) for _ in range(60)]
    rows += [(2, rng.choice("abc"), 1e9 + rng.gauss(0, 0.1)) for _ in range(90)]
    rows += [(3, "only", float(value)) for value in range(4)]
    rows += [
        (4, group, value) for group, value in (("a", 0.1), ("b", 0.7)) for _ in range(7)
    ]
    rows += [(5, group, float(ord(group))) for group in "abc"]
    rows += [
        (study, "a", value) for study in (1, 6) for value in (None, NAN, INF, -INF)
    ]
    rows += [(7, rng.choice("ab"), rng.uniform(-1e7, 1e7)) for _ in range(30)]
    rows += [(None, "a", 1.0), (1, None, 1.0)]
    return [(*row, _random_timestamp(rng)) for row in rng.sample(rows, len(rows))]


def _make_events() -> list[tuple]:
    rows = [
        (event_type, value)
        for event_type in ("a", "A", "", None)
        for value in (1.0, None, NAN, INF)
    ]
    return [*rows, ("a", 4.0), ("A", -2.0), ("A", -2.0)]


def _make_ratings(
    rng: random.Random, users: list[int], items: list[int]
) -> list[tuple]:
    rows = [
        (rng.choice([users[4], *rng.choices(users, k=2)]), item, rng.randint(2, 10) / 2)
        for item in rng.choices(items, k=240)
    ]
    rows += [rows[0]] * 20
    rows += [(None, 3, 1.0), (3, None, 1.0), (3, 3, None), (3, 3, NAN), (50, 3, INF)]
    return [(*row, _random_timestamp(rng)) for row in rows]


def _make_sensor_readings(rng: random.Random) -> list[tuple]:
    def sample_channel_value(channel: str, activity: int | None) -> float | None:
        if channel == "chest_temp" or rng.random() < 0.1:
            return rng.choice([None, NAN, INF, -INF])
        return rng.gauss(random.Random(f"{channel}{activity}").uniform(-6, 6), 1)

    sessions = [
        (subject, activity)
        for subject in (101, 102, -7, None)
        for activity in (1, 9, 24)
    ]
    sessions += [(101, 20), (109, 0), (102, 99), (102, None)]
    return [
        (
            reading_id,
            subject,
            0.0,
            activity,
            *(sample_channel_value(channel, activity) for channel in CHANNELS),
        )
        for reading_id, (subject, activity) in enumerate(sessions * 5)
    ]


def _make_initial_vectors(rng: random.Random, word: str) -> tuple:
    weights = [rng.uniform(-0.5, 0.5) for _ in range(102)]
    return word, weights[:50], weights[50], weights[51:101], weights[101]


def _make_documents(rng: random.Random, words: list[str]) -> list[tuple]:
    texts = [None, "", "\n", "a\n", "a\n\n", "a\r\nb\rc\n\rd\r\n"]
    texts += ["x\u2028y\x0bz\x85", "\ufeffmark"]
    rows = [(text, "en") for text in texts]
    for lang in ("en", "EN", "", "a/b", None):
        rows += [("\n".join(_make_corpus_lines(rng, words)), lang)] * 2
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]
