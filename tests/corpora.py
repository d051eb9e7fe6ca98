"""Small test datasets. All mail, addresses and contact numbers here are synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 3, 9, 22, tzinfo=timezone.utc)
_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_MAIL_COLUMNS = {"mail_id": _ID, "mailbox_id": _ID, "text": _TEXT, "label": _TEXT}
TABLE_COLUMNS = {
    "train_mail": _MAIL_COLUMNS,
    "dev_mail": _MAIL_COLUMNS,
    "raw_mail": _MAIL_COLUMNS,
    "test_mail": {"mail_id": _ID, "mailbox_id": _ID, "text": _TEXT},
    "mail_feed": {
        "message_id": _ID,
        "mailbox_id": _ID,
        "sent_at": _TIME,
        "received_at": _TIME,
        "text": _TEXT,
    },
    "user_reports": {
        "report_id": _ID,
        "message_id": _ID,
        "reported_at": _TIME,
        "label": _TEXT,
    },
    "lexicon": {"word": _TEXT, "freq": _ID},
    "stop_list": {"entry": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "quality": pa.int32()},
}

SPAM_WORDS = "发票 优惠 免费 中奖 增值税 代理 价格 产品".split()
HAM_WORDS = "会议 报告 实验室 论文 研究 研究生 生命 起源".split()
COMMON_WORDS = "公司 服务 电话 联系方式 信息 时间 的 了 猫 哈哈".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "no Han here",
    "发-票 ab龥龦㐀。😀",
    "天",
    "哈" * 301,
    "的了的",
    '"a",\\\r\nb\r',
]
RELAYS = ["10.0.0.1"] * 6 + [
    "10.0.0.2",
    "010.0.0.1",
    "999.2.2.2",
    "１０.0.0.1",
    "10.0.1.7",
    "10.0.1",
    "1234.0.0.1",
]
CONTACTS = [
    "QQ:0123",
    "qq : 123",
    "Qq:１２３",
    "QQ：77",
    "qq\u3000:\x1c\n45",
    "ｑｑ:9",
    "xQQ:8 qq:123 QQ:8",
    "QQ:",
]


def write_table(path, table, rows):
    columns = TABLE_COLUMNS[table]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(output_dir, tables):
    for table in TABLE_COLUMNS:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def generate_mail_text(rng, is_spam):
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TEXTS)
    words = (
        (SPAM_WORDS if is_spam else HAM_WORDS) * 3
        + SPAM_WORDS[:6]
        + HAM_WORDS[:6]
        + COMMON_WORDS * 3
    )
    body = rng.choices(words, k=rng.choice([1, 2, 3, 8, 60])) + [
        chr(0x5000 + rng.randrange(90))
    ] * (rng.random() < 0.3)
    relays = rng.choices(
        RELAYS + [f"10.0.{rng.randrange(4)}.{rng.randrange(60)}"] * 4,
        k=rng.choice([0, 1, 1, 1, 2]),
    )
    contact = (
        rng.choice(CONTACTS + [f"QQ:{rng.randrange(30)}"] * 4)
        if rng.random() < 0.2 + 0.3 * is_spam
        else ""
    )
    return (
        "".join(f"Received: ([{relay}])\n" for relay in relays)
        + rng.choice(["", "，"]).join(body)
        + contact
    )


def odd(seed=7):
    """Generate edge-case tables with null, malformed, duplicate and tied rows, skewed to one relay, mailbox and message."""
    rng = random.Random(seed)

    def generate_label(is_spam):
        return (
            rng.choice([None, "", " 1", "1.0", "１", "0", "1"])
            if rng.random() < 0.15
            else str(is_spam)
        )

    def generate_mails(count):
        ids = [*rng.sample(range(-50, 500), count - 2), -(2**63), 2**63 - 1]
        labeled_ids = [(mail_id, rng.randrange(2)) for mail_id in ids]
        return [
            (
                i,
                rng.choice([None, 1, 1, 1, 2, 3, 4 + y]),
                generate_mail_text(rng, y),
                generate_label(y),
            )
            for i, y in labeled_ids
        ]

    def random_offset(*minutes):
        return timedelta(
            minutes=rng.choice(minutes), microseconds=rng.choice([0, 0, 1])
        )

    feed, reports = [], []
    for message_id in rng.sample(range(1000), 90):
        sent = (
            START_TIME
            + timedelta(days=rng.choice([0, 0, 1, 3]), minutes=30 * rng.randrange(12))
            + random_offset(0)
        )
        received = sent + random_offset(-5, 1, 1, 60, 3000)
        mailbox_id = rng.choice([None, 1, 2])
        sent_at = rng.choice([sent] * 9 + [None])
        feed.append(
            (message_id, mailbox_id, sent_at, received, generate_mail_text(rng, 1))
        )
    for report_id in range(120):
        message_id, _, _, received, _ = rng.choice(
            [feed[0], rng.choice(feed), rng.choice(feed)]
        )
        reported_message_id = rng.choice([message_id] * 12 + [None, -1])
        reports.append(
            (
                report_id,
                reported_message_id,
                received + random_offset(-10, 0, 90, 1440, 5000),
                generate_label(rng.randrange(2)),
            )
        )

    lexicon = [
        (word, rng.choice([2, 4, 8, 100]))
        for word in SPAM_WORDS + HAM_WORDS + COMMON_WORDS
        if word != "猫"
    ]
    lexicon += [
        ("研究", 7),
        ("命", 2),
        ("哈", 1),
        ("猫", 0),
        ("天", -3),
        ("龥", None),
        (None, 9),
        ("", 9),
        ("发 票", 50),
    ]
    doc_words = "Straße STRASSE été ÉTÉ éte the the The a1b it's Ünï 𐐀𐐨 ｚ 发票 ΟΔΟΣ οδος Οδος İstanbul".split()
    documents = [
        " ".join(rng.choices(doc_words, k=rng.randrange(9))) for _ in range(30)
    ] + [None, "123", "once"]
    return {
        "train_mail": generate_mails(150),
        "dev_mail": generate_mails(70),
        "test_mail": generate_mails(50),
        "raw_mail": generate_mails(60),
        "mail_feed": feed + rng.choices(feed, k=15),
        "user_reports": reports + rng.choices(reports, k=15),
        "lexicon": lexicon,
        "stop_list": [
            (entry,)
            for entry in ["的\r", "\u3000了\t", "的", None, " ", "天", "联系", "the"]
        ],
        "documents": list(enumerate(documents)),
        "labels": [
            (doc_id, rng.choice([0, 0, 1, 1, 2, None])) for doc_id in range(5, 40)
        ],
    }


def bare():
    """Return the minimal trainable dataset: one empty mail and document per class. All other tables are empty."""
    return {
        "train_mail": [(1, None, None, "1"), (2, None, "", "0")],
        "documents": [(1, None), (2, "")],
        "labels": [(1, 0), (2, 1)],
    }
