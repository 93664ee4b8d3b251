"""Small edge-case tables. All texts, addresses and malformed CSV files here are synthetic test data."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import derive_data_dir, read_arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\N{NO-BREAK SPACE}\x1c\x85",
    "the of and",
    "12 345 !!!",
    "http://only.test/a",
    "PORT TOWN (Reuters) - Council analysts publish the quarterly figures.",
    "Lyon (afp)-\N{THIN SPACE}Analysts doubt the agreement, the council says",
    "SHOCKING hoax exposed!!! Insiders leak the secret cure at www.cure.test now",
    "Verify your account at HTTP://Bank.test/login or https://bank.test/x, password needed!",
    "<p>Dear <b\nclass=x>friend</b>, <> 1 < 2 and <a\rb> you cannot miss it, gonna gimme refund</p> <open",
    "Agenda attached.\r\nThanks for the review\r\n\r\n> quoted reply",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT} \N{ZERO WIDTH SPACE} ВЕДА 雲海 x² 🙂 a b",
    "hoax hoax hoax hoax",
    " ".join(["meeting agenda budget"] * 6000) + " password",
]

# Simulate skew from a spam campaign: one text makes up a third of every table.
EDGE_CASE_TEXTS += ["Urgent: claim your prize refund today!"] * (
    len(EDGE_CASE_TEXTS) // 2
)

EDGE_CASE_TITLES = [None, "", "Budget talks", "U.S. security: 3 ACCOUNTS", " padded\t"]
LABELS = [1, 0, 1, 0, None, 0, 1, 2, 0]

EMAIL_HEADER = "id,sender,receiver,subject,body,label"

CSV_FILES = [
    ("email", EMAIL_HEADER),
    (
        "email",
        f'\N{ZERO WIDTH NO-BREAK SPACE}{EMAIL_HEADER}\r\n1,a,b,"x, ""y""","p\r\nq",1\r\n\r\n',
    ),
    (
        "email",
        f'{EMAIL_HEADER}\n2,NA,"null", s ,verify\rnow\n2,NA,"null", s ,verify\rnow\n3\n',
    ),
    (
        "email",
        f"{EMAIL_HEADER}\n4,a,b,c,d,1,\nx,a,b,c,d,0\n,a,b,c,d,0\n5,a,b,c,d,1.0\n \n",
    ),
    (
        "fake",
        'id,title,text\n1,,"\n\n"\n1,#N/A N/A,back\\slash\n99999999999999999999,a,b\n-7,"""",""',
    ),
    ("real", "id,title,text\n\n\n8,only a title\nid,title,text\n#9,a,b\n"),
    (
        "mixed",
        "id,title,text,label\n1,t,,1\n2,, ,\n3,t,nan,0\n4,t,x,yes\n5,t,x,-1\n6,t,x,3000000000\n",
    ),
    ("unknown", "a,b\n1,2\n"),
]


def create_edge_case_data_dir(output_dir: Path, base_dir: str) -> str:
    """Create a data directory of edge-case rows, with ``base_dir``'s served model and partly corrupted word vectors."""
    start = datetime(2024, 3, 1, 23, 30, tzinfo=UTC)
    rows = [
        (
            3 * n - 5,
            EDGE_CASE_TITLES[n % len(EDGE_CASE_TITLES)],
            text,
            LABELS[n % len(LABELS)],
            start + timedelta(hours=37 * (n % 11)),
        )
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    posts = [
        (row_id, timestamp, title, text) for row_id, title, text, _, timestamp in rows
    ]
    invalid_vectors = {
        "agenda": [math.nan] * 96,
        "refund": [1.0] * 95 + [None],
        "prize": [-math.inf] + [0.0] * 95,
        "claim": [],
    }
    vectors = (
        dict(zip(*read_arrow_table(base_dir, "word_vectors").to_pydict().values()))
        | invalid_vectors
        | {"": [1.0] * 96}
    )
    return derive_data_dir(
        output_dir,
        base_dir,
        fake_articles=[
            (row_id, title, text, title, None)
            for row_id, title, text, _, _ in rows[::2]
        ],
        real_articles=[
            (row_id, title, text, None, "1 May")
            for row_id, title, text, _, _ in rows[:-3]
        ],
        mixed_articles=[
            (row_id, title, text, label) for row_id, title, text, label, _ in rows
        ],
        news_inbox=[
            (row_id, timestamp, text) for row_id, _, text, _, timestamp in rows
        ],
        email_corpus=[
            (row_id, None, title, timestamp, title, text, label)
            for row_id, title, text, label, timestamp in rows
        ],
        form_posts=posts + posts[:4] + [posts[9]] * 12,
        csv_files=[
            (n, corpus, f"{n}.csv", content)
            for n, (corpus, content) in enumerate(CSV_FILES)
        ],
        word_vectors=vectors.items(),
    )
