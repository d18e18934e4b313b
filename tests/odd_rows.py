"""A small edge-case dataset. All rows, including the malformed lines, are synthetic test data.

It has one hot business and one hot user, with nulls, duplicates and near-identical IDs throughout.
"""

import json
import random
from datetime import UTC, datetime, timedelta

EDGE_CASE_IDS = [
    "",
    " ",
    "97",
    "100",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "😀",
    "null",
    "#1",
]
EDGE_CASE_IDS += ["x,y", 'say "hi"', "it's", "back\\", "two\nlines", "cr\r", "1:2"]
USERS = EDGE_CASE_IDS + [f"user-{n}" for n in range(34)]
BUSINESSES = [f"shop-{n}" for n in range(13)] + EDGE_CASE_IDS
CITIES = ["", "Ash", "ash", "Ash ", 'Elm, "Old"', "Zürich", "Zürich", None]
NEW_YEAR = datetime(2019, 1, 1, tzinfo=UTC)

MALFORMED_JSON = [
    None,
    "",
    "\r",
    "  ",
    "null",
    "17",
    "# export interrupted",
    '{"user_id":"a","business_id":"a","stars":4',
    '{"user_id":"a","business_id":"a"} trailing',
    '{"user_id":"a","business_id":"a"}]',
    '{"user_id":"a","business_id":"a"},{"_seal":0}]',
    '{"user_id":"a","business_id":"a"}{"user_id":"a","business_id":"a"}',
    '[{"user_id":"a","business_id":"a"}]',
    "{'user_id':'a','business_id':'a'}",
    "{}",
    '{"user_id":97,"business_id":100,"stars":3}',
    '{"User_Id":"a","Business_Id":"a","stars":3}',
    '{"nested":{"user_id":"a","business_id":"a"}}',
    ' { "business_id" : "\\u0061" , "user_id" : "\\u00e9" , "stars" : 45e-1 , "city" : 7 }\r',
    '{"user_id":"a","business_id":"A","stars":"4","review_id":1.0,"review_count":"9","text":1}',
    '{"user_id":"a","business_id":"97","stars":40,"review_id":9223372036854775808,"date":2018}',
]
DATES = [
    "2018-03-09 17:05:00",
    "2018-02-30 10:00:00",
    "2018-3-9 17:05:00",
    "2018-03-09T17:05:00",
]
DATES += ["2017-12-31 23:59:59", "2018-03-11 02:30:00", "2018-03-09 17:05:00 ", None]
MALFORMED_CSV = [
    None,
    "",
    "\r",
    "user_id,business_id,stars",
    "user_id,business_id,stars\r",
    "a,a",
]
MALFORMED_CSV += [
    ",a,3",
    "a,,3",
    "a,a,",
    "a,a,NaN",
    "a,a,40",
    "a,a,0.5",
    "a,a,4.",
    "a,a, 4",
]
MALFORMED_CSV += ["a,a,4e0", "a,a,٤", "a,a,4\r\r", '"a",a,03.50,app', "a\rb,a,2"]
MALFORMED_CSV += ["user_id,business_id,5"]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    ratings = [(*pair, _random_stars(rng)) for pair in _pairs(rng, 0.6)]
    ratings += [("loner", f"stall-{n}", 3.0) for n in range(4)]
    test_pairs = [
        (_random_user_id(rng), _random_business_id(rng), _random_stars(rng))
        for _ in range(150)
    ]
    return {
        "reviews": _generate_reviews(rng),
        "review_lines": _add_line_numbers(
            rng, [(line,) for line in _generate_review_lines(rng) + MALFORMED_JSON]
        ),
        "businesses": _add_line_numbers(
            rng, [_random_business_row(rng) for _ in range(40)]
        ),
        "business_lines": _add_line_numbers(
            rng, [(line,) for line in _generate_business_lines(rng) + MALFORMED_JSON]
        ),
        "visits": _generate_visits(rng)
        + [("user_id", "business_id")] * 12
        + [("user_id", "a")] * 13,
        "ratings": _add_line_numbers(rng, ratings),
        "test_pairs": _add_line_numbers(
            rng, test_pairs + test_pairs[:5] + [("loner", "stall-0", 2.0)]
        ),
        "rating_lines": _add_line_numbers(
            rng, [(line,) for line in _generate_rating_lines(rng) + MALFORMED_CSV]
        ),
        "bundles": _add_line_numbers(
            rng, [(members,) for members in _generate_bundles(rng)]
        ),
        "arrivals": arrivals(rng),
    }


def arrivals(rng: random.Random, n_rows: int = 450) -> list[tuple]:
    """Generate events with tied timestamps, a gap, a hot key, clock skew and out-of-order `seq`."""
    # The last two IDs collide in the Bloom filter (they set the same bits).
    ids = [*USERS, None, "long-" * 90, "aaa", _congruent_id("aaa", 69_997)]
    rows = []
    for seq in rng.sample(range(2**40), n_rows):
        offset_seconds = rng.choice([rng.randrange(-60, 20), rng.randrange(130, 200)])
        received_at = NEW_YEAR + timedelta(
            seconds=offset_seconds, microseconds=rng.choice([0, 0, 999_999])
        )
        delay = rng.choice([0, 1.5, 7, 60, 60.000001, 3000, -15, -86_400, None])
        sent_at = None if delay is None else received_at - timedelta(seconds=delay)
        rows.append(
            (
                seq,
                received_at,
                sent_at,
                "bot" if rng.random() < 1 / 3 else rng.choice(ids),
            )
        )
    return rows


def _congruent_id(text: str, modulus: int) -> str:
    number = int.from_bytes(text.encode())
    candidates = ((number + k * modulus).to_bytes(len(text)) for k in range(1, 100))
    return next(
        c.decode() for c in candidates if c.isascii() and c.decode().isprintable()
    )


def _add_line_numbers(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        (line_no, *row)
        for line_no, row in zip(rng.sample(range(2**40), len(rows)), rows)
    ]


def _random_stars(rng: random.Random) -> float | None:
    return rng.choice([1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 4.0, 4.5, 5.0, 5.0, None])


def _random_user_id(rng: random.Random) -> str | None:
    return rng.choice([*USERS, *["regular"] * 20, "stranger", "stranger", None])


def _random_business_id(rng: random.Random) -> str | None:
    return rng.choice([*BUSINESSES, *["mall"] * 15, "unknown", "unknown", None])


def _pairs(rng: random.Random, in_cluster_prob: float) -> list[tuple]:
    """Generate (user, business) pairs with three clusters, one hot business and one hot user."""
    pairs = [(user, "mall") for user in USERS if rng.random() < 0.9]
    pairs += [("regular", business) for business in BUSINESSES if rng.random() < 0.9]
    for u, user in enumerate(USERS):
        for b, business in enumerate(BUSINESSES):
            if rng.random() < (in_cluster_prob if u % 3 == b % 3 else 0.02):
                pairs.append((user, business))
    return pairs + rng.sample(pairs, 40) + [(None, "a"), ("a", None), (None, None)]


def _generate_visits(rng: random.Random) -> list[tuple]:
    """Generate visits, tripling those of some users so that they count as active."""
    visits = _pairs(rng, 0.72)
    return visits + [visit for visit in visits if visit[0] in EDGE_CASE_IDS] * 2


def _generate_reviews(rng: random.Random) -> list[tuple]:
    boundaries = [
        NEW_YEAR,
        datetime(2018, 1, 1, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
    ]
    timestamps = [
        *boundaries,
        *(boundary - timedelta(microseconds=1) for boundary in boundaries),
        None,
    ]
    rows = [
        (
            n,
            _random_user_id(rng),
            _random_business_id(rng),
            _random_stars(rng),
            rng.choice(timestamps),
        )
        for n in range(400)
    ]
    # Some users review the same four businesses, mostly in the same order, a few with tied times.
    for user in USERS[:16]:
        day_offsets = [0, rng.choice([1] * 9 + [5]), 2, rng.choice([3] * 9 + [2])]
        visits = zip(["tour-1", "tour-0", "tour-2", "tour-😀"], day_offsets)
        rows += [
            (len(rows), user, b, _random_stars(rng), NEW_YEAR + timedelta(d))
            for b, d in visits
        ]
    return rows + rows[:20]


def _random_business_row(rng: random.Random) -> tuple:
    return (
        _random_business_id(rng),
        "Café",
        rng.choice(CITIES),
        _random_stars(rng),
        rng.choice([0, 3, 40, 90, None]),
    )


def _generate_review_lines(rng: random.Random) -> list[str]:
    lines = []
    for n in range(80):
        review = {
            "review_id": 2**62 + n,
            "user_id": _random_user_id(rng),
            "business_id": _random_business_id(rng),
        }
        review |= {"stars": _random_stars(rng), "date": rng.choice(DATES)}
        review["text"] = '","date":"2018-01-01","user_id":"x' + "long " * (
            9000 if n == 0 else 1
        )
        lines.append(json.dumps(review, ensure_ascii=n % 2 == 0, sort_keys=n % 3 == 0))
    return lines + lines[:3]


def _generate_business_lines(rng: random.Random) -> list[str]:
    field_names = ("business_id", "name", "city", "stars", "review_count")
    nested = {"attributes": {"city": "Nowhere", "stars": 1}}
    return [
        json.dumps(nested | dict(zip(field_names, _random_business_row(rng))))
        for _ in range(40)
    ]


def _generate_rating_lines(rng: random.Random) -> list[str]:
    suffixes = ["1", "2.5", "4.0\r", "5,app"]
    return [
        f"user-{rng.randrange(8)},shop-{rng.randrange(6)},{rng.choice(suffixes)}"
        for _ in range(60)
    ]


def _generate_bundles(rng: random.Random) -> list[list | None]:
    bundles = [
        [_random_business_id(rng) for _ in range(rng.randrange(1, 4))]
        for _ in range(30)
    ]
    bundles += [BUSINESSES[:12:3], BUSINESSES, ["unknown", "unheard of"], ["mall"]]
    return bundles + bundles[-4:] + [None, [], [None]]
