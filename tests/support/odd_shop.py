"""Small source tables full of edge cases. All data, including the malformed JSON, is synthetic.

Values have low cardinality so that nulls, duplicates, ties and join fan-out occur together.
"""

import json
from datetime import datetime, timedelta
from random import Random

from rankflow.days import Days
from rankflow.plans.report_scope import REPORT_TITLE
from tests.support.tables import (
    content,
    make_spu_mapping,
    make_goods_snapshot,
    make_grade,
)

# Covers two month boundaries, a one-day gap and a gap of more than a week.
DAYS = [
    *Days.between(20211029, 20211102),
    *Days.between(20211104, 20211117),
    20211130,
    20211201,
]

# The last two titles sort one way by code point and the other way in UTF-16.
TITLES = [REPORT_TITLE, REPORT_TITLE.lower(), 'It\'s "100%" {x}\\', "", "Ｚ剧", "😀"]
CIDS = ["hot", "hot2", "42", "", "null", "é😀", "late"]
SPUS = ["mug", "Mug", "mug ", "", "ｍ", "😀", "lamp", "tote"]
PRODUCTS = [
    *(
        f"{kind} {colour}"
        for kind in ("Big mug", "lamp", "😀 tote")
        for colour in ("red", "crème")
    ),
    *(
        "BIG MUG\tred",
        " big　mug\r\nred!",
        'a,"b"\\',
        "",
        "ab",
        "mug",
        "月光杯 限定",
        "\\N",
    ),
]
SLOTS = [*"0123456", "03", " 3 ", "+1", "-1", "2147483647"]
BAD_SLOTS = [None, "", "x", "2.7", "\t1", "1\n", "٣", "2147483648", "1e1", "+"]
BAD_PAYLOADS = [
    None,
    "",
    "[]",
    "{}",
    '{"cur_pg":{"cid":null}}',
    '{"cur_pg":{"cid":"hot"},"app":{',
]
BAD_TIMES = [
    None,
    "",
    "2021-02-30 10:00:00",
    "2021-11-05",
    "2021-11-05T10:00:00",
    "1636106400",
]
BAD_TIMES += ["2021-11-05 24:00:01", "2021-11-5 10:00:00", "2021-11-05 10:00:00\n"]


class _RandomDataGenerator(Random):
    def mostly(self, value, edge_cases=(None,)):
        return self.choice(edge_cases) if self.random() < 0.08 else value

    def skewed(self, values):
        """Sample with skew: the first value accounts for over a third of the samples."""
        return self.mostly(values[0] if self.random() < 0.35 else self.choice(values))

    def with_repeats(self, rows):
        with_duplicates = rows + self.sample(rows, len(rows) // 12)
        return self.sample(with_duplicates, len(with_duplicates))

    def moment(self, day):
        """Sample a timestamp. Values cluster near midnight, often exactly 10 minutes or a day apart."""
        hours = self.choice([0, 0, 7, 23, 23])
        minutes = self.choice([0, 10, 50, 59])
        offset = timedelta(hours=hours, minutes=minutes)
        return datetime.fromisoformat(str(day)) + offset


def _to_hour_key(timestamp: datetime) -> int:
    return int(timestamp.strftime("%Y%m%d%H"))


def _random_action(rng: _RandomDataGenerator, event_id: int) -> dict:
    event_time = rng.moment(rng.choice(DAYS)) + timedelta(
        microseconds=rng.choice([0, 0, 1, 999_999])
    )
    cid = rng.skewed([*CIDS, 42, "unknown"])
    payload = {
        "ref_pg": {"cid": "hot2"},
        "cur_pg": rng.mostly({"cid": cid}, ['{"cid":"hot"}']),
    }
    return {
        "event_id": event_id,
        "imp_hour": _to_hour_key(event_time),
        "ei": rng.mostly(
            rng.choice(["imp", "imp", "imp", "click"]), [None, "IMP", "cart"]
        ),
        "pgid": rng.mostly("page_goods_list_h5", [None, "page_search"]),
        "eid": rng.mostly("goods_card", [None, "goods_card "]),
        "goods_id": rng.skewed(range(16)),
        "item_idx": rng.mostly(rng.choice(SLOTS), BAD_SLOTS),
        "udf_kv": rng.mostly(
            json.dumps(payload, indent=rng.choice([None, 1])), BAD_PAYLOADS
        ),
        "user_id": rng.skewed(range(4)),
        "event_time": rng.mostly(event_time, [None, event_time + timedelta(days=2)]),
        "load_hour": _to_hour_key(
            event_time + timedelta(hours=rng.mostly(0, [-1, 1, 30, 400]))
        ),
    }


def _random_order_changes(rng: _RandomDataGenerator, order_id: int) -> list[dict]:
    return [
        {
            "order_id": order_id,
            "imp_date": day,
            "product_title": rng.skewed(PRODUCTS),
            "product_num": rng.mostly(rng.choice([1, 1, 2, 3]), [None, 0, -2, 100]),
            "cid": rng.skewed(CIDS),
            "order_pay_time": rng.mostly(
                str(rng.moment(rng.mostly(day, DAYS))), BAD_TIMES
            ),
            "is_order_pay_today": rng.mostly(1, [0, None, 2]),
            "user_id": rng.skewed(range(4)),
            "goods_id": rng.skewed(range(16)),
            "order_status": rng.mostly(
                "paid", [None, "refunded", "refunded", "REFUNDED"]
            ),
        }
        for day in rng.sample(DAYS, rng.randint(1, 3))
    ]


def _random_grade(rng: _RandomDataGenerator) -> dict:
    prefer_type = rng.mostly(
        rng.choice(["video_interest", "ip_interest"]), [None, "IP_INTEREST"]
    )
    grade = rng.mostly(rng.randint(0, 4) / 4, [None, float("nan"), float("inf"), -0.0])
    spu = rng.skewed([*SPUS, *PRODUCTS[:8]])
    return make_grade(spu, grade, rng.skewed(TITLES), prefer_type, rng.choice(DAYS[1:]))


def odd_shop(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = {
        "app_actions": [_random_action(rng, event_id) for event_id in range(-5, 3000)],
        "content_snapshots": [
            content(
                rng.mostly(cid, [None, "hot"]),
                rng.mostly(title, [None, *TITLES]),
                day,
                hour,
            )
            for day in [20211028, *DAYS]
            for hour in ([7] if day in (20211028, DAYS[-1]) else [7, 23])
            for cid, title in zip(CIDS, [REPORT_TITLE, *TITLES])
        ],
        "goods_snapshots": [
            make_goods_snapshot(
                rng.mostly(goods_id, [None, 0]),
                rng.mostly(title, [None, *PRODUCTS]),
                day,
            )
            for day in DAYS
            for goods_id, title in enumerate(PRODUCTS)
        ],
        "spu_map": [
            *(
                make_spu_mapping(title, rng.choice(SPUS))
                for title in PRODUCTS[:5] + PRODUCTS[:3]
            ),
            *(
                make_spu_mapping(PRODUCTS[0], None),
                make_spu_mapping(PRODUCTS[5], None),
                make_spu_mapping(None, "mug"),
            ),
            *(
                make_spu_mapping(None, "alone"),
                make_spu_mapping("", "lamp"),
                make_spu_mapping("retired", "tote"),
            ),
        ],
        "trade_orders": [
            row
            for order_id in range(400)
            for row in _random_order_changes(rng, order_id)
        ],
        "preference_grades": [
            *(_random_grade(rng) for _ in range(1500)),
            make_grade(kind="topic_interest", day=20211205),
        ],
    }
    return {name: rng.with_repeats(rows) for name, rows in tables.items()}
