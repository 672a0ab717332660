"""Small synthetic input tables covering edge cases. All names, texts and malformed values are fictional test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hemline.sources import schemas

SCHEMAS = {
    schema.name: schema
    for schema in (
        schemas.ARTICLES,
        schemas.OCCASIONS,
        schemas.STOP_WORDS,
        schemas.PRODUCT_VECTORS,
        schemas.RENTAL_REVIEWS,
        schemas.SHOP_REVIEWS,
        schemas.RATING_PATCHES,
        schemas.RENTALS,
        schemas.HOLDOUT_RENTALS,
        schemas.REVIEW_LINES,
        schemas.CATALOG_LINES,
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

OCCASIONS = {
    "work": "Tailored for the office and client meetings.",
    "party": "Sequins for a loud party; dance floor.",
    "photoshoot": "Studio portraits, camera and lens.",
    "formal_affair": "A gala or banquet with speeches.",
    "vacation": "Linen for the beach, café and cruise.",
}
NUM_PRODUCTS = 48

_WORDS = "tailored office meetings sequins party dance floor camera gala linen beach café silk wrap the a".split()
_SENTIMENT_WORDS_BY_RATING = {
    2.0: "awful torn",
    4.0: "itchy dull",
    6.0: "plain okay",
    8.0: "lovely comfy",
    10.0: "stunning superb",
}
_FILLER_TEXTS = [
    "Wore it to the office party.",
    "Black-tie gala, size 10!",
    "On a beach cruise;",
    "it's 3½ in long",
    "x y",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\xa0\u2003",
    "NA",
    "08",
    'a "b", c\\',
    "one\r\ntwo\rthree\nfour",
    " 옷 😀 É ",
    "#;\\",
]
_HEIGHTS = [
    None,
    "",
    "tall",
    "5.5ft",
    "5FT 3IN",
    "' 7\"",
    "6'",
    "6ft",
    "5' 4' 2",
    "\xa05ft 4in\t",
    "+5'-1",
    "5ft 4'",
]
_SIZES = [None, "", "size 8", "1.2.3", "5.", ".5", ".", " 12.5 long", "08", "6 petite"]
_BUSTS = [None, "", "34", "c", "36 b", "32+", "34DD/E", " 38d+ ", "34c (eu)", "34c\nd"]
_WEIGHTS = [
    None,
    "",
    "lbs",
    "130 LBS",
    "137.5lbs",
    "1e2",
    "1e999",
    "NaN",
    "60kg",
    "141lbs",
]
_FITS = ["fit", "fit", "small", "large", "Fit", None]


def write_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are filled with nulls."""
    schema = pa.schema(
        {
            column.name: _ARROW_TYPES[column.type]
            for column in SCHEMAS[table_name].fields
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        write_file(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "articles": _generate_articles(rng),
        "occasions": [
            {"occasion": name, "list_order": 50 - 7 * index, "description": description}
            for index, (name, description) in enumerate(OCCASIONS.items())
        ],
        "stop_words": [
            {"word": word, "list_name": name}
            for name, words in (
                ("catalog", "the and for with or"),
                ("review", "the it to on size"),
            )
            for word in words.split()
        ],
        "product_vectors": _vectors(),
        "rental_reviews": [
            _generate_rental_review(rng, review_id) for review_id in range(1300)
        ],
        "shop_reviews": [
            _generate_shop_review(rng, review_id) for review_id in range(400)
        ],
        "rating_patches": _patches(rng),
        "rentals": [_generate_rental(rng, rental_id) for rental_id in range(1500)]
        + _make_edge_case_rentals(),
        "holdout_rentals": [
            _generate_holdout_rental(rng, rental_id) for rental_id in range(500)
        ],
        "review_lines": _make_line_rows(_REVIEW_FILES, "line_text"),
        "catalog_lines": _make_line_rows(_CATALOG_FILES, "line_bytes"),
    }


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return default if rng.random() < 0.85 else rng.choice(edge_cases)


def _generate_timestamp(rng: random.Random) -> datetime | None:
    offset = timedelta(hours=rng.randrange(24 * 150), microseconds=rng.randrange(10**6))
    edge_cases = [
        None,
        datetime(2024, 1, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    return _maybe_edge_case(rng, datetime(2023, 11, 1, tzinfo=UTC) + offset, edge_cases)


def _generate_product_code(rng: random.Random, product_id: int) -> str | None:
    return _maybe_edge_case(
        rng,
        f"{product_id:010d}",
        [str(product_id), f" {product_id}\xa0", None, " ", f"9{product_id:011d}"],
    )


def _generate_articles(rng: random.Random) -> list[dict]:
    rows = [
        {
            "article_id": article_id,
            "product_code": _generate_product_code(rng, article_id % NUM_PRODUCTS),
            "prod_name": _maybe_edge_case(
                rng, f"Model É{article_id}", [None, "", " Robe\xa0d'été\n"]
            ),
            "product_type_name": _maybe_edge_case(
                rng, "Dress" if article_id % 4 else "Coat", ["dress", "Dress ", None]
            ),
            "colour_group_name": rng.choice(["Black", " Mint ", None]),
            "detail_desc": _maybe_edge_case(
                rng, " ".join(rng.choices(_WORDS, k=5)), [None, " ", "silk, " * 2000]
            ),
        }
        for article_id in rng.sample(range(3 * NUM_PRODUCTS), 3 * NUM_PRODUCTS)
    ]
    return [*rows, *rows[:9], {"article_id": 900, "product_code": "900"}]


def _vectors() -> list[dict]:
    """Generate embeddings for products 0-39 and 800. Product 5 has a zero vector, 6 and 7 match, and 800 is never rented."""
    vectors = np.random.default_rng(7).normal(size=(40, 4)) @ np.random.default_rng(
        8
    ).normal(size=(4, 384))
    vectors[5], vectors[6] = 0, vectors[7]
    vectors_by_product = {**dict(enumerate(vectors)), 800: vectors[1] + vectors[2]}
    return [
        {"product_code": f"{product_id:010d}", "embedding": vector}
        for product_id, vector in vectors_by_product.items()
    ]


def _generate_review(rng: random.Random, review_id: int) -> dict:
    """Generate the common review fields. To simulate skew, a third of the reviews share one user and item."""
    return {
        "review_id": review_id,
        "user_id": (
            _maybe_edge_case(rng, rng.randrange(2, 30), [None]) if review_id % 3 else 1
        ),
        "item_id": (
            _maybe_edge_case(rng, rng.randrange(5), [None]) if review_id % 3 else 1
        ),
        "height": _maybe_edge_case(rng, f"5' {rng.randrange(12)}\"", _HEIGHTS),
        "size": _maybe_edge_case(rng, str(2 * rng.randrange(1, 9)), _SIZES),
        "fit": rng.choice(_FITS),
        "reviewed_at": _generate_timestamp(rng),
    }


def _generate_rental_review(rng: random.Random, review_id: int) -> dict:
    rating = rng.choice(list(_SENTIMENT_WORDS_BY_RATING))
    text = " ".join(
        [
            *rng.sample(_FILLER_TEXTS, 2),
            "So",
            rng.choice(_SENTIMENT_WORDS_BY_RATING[rating].split()),
        ]
    )
    return {
        **_generate_review(rng, review_id),
        "rating": _maybe_edge_case(rng, rating, [None]),
        "review_text": (
            "long story " * 3000 + "the beach"
            if review_id == 4
            else _maybe_edge_case(rng, text, _EDGE_CASE_TEXTS)
        ),
        "rented_for": _maybe_edge_case(
            rng, rng.choice(["wedding", "party"]), [None, "Party", " party", ""]
        ),
        "category": _maybe_edge_case(
            rng, "dress", [None, "Dress", "dresses", "gown", "unknown"]
        ),
        "weight": rng.choice(_WEIGHTS),
        "bust_size": _maybe_edge_case(
            rng, rng.choice(["32", "34", "34", "36"]) + rng.choice("abbc"), _BUSTS
        ),
    }


def _generate_shop_review(rng: random.Random, review_id: int) -> dict:
    review = _generate_review(rng, review_id)
    return {
        **review,
        "size": _maybe_edge_case(rng, review["size"], ["0", "40"]),
        "quality": _maybe_edge_case(
            rng,
            str(rng.randrange(6)),
            [None, "", "NaN", "good", " 3 ", "5.5", "-1", "4d"],
        ),
        "category": _maybe_edge_case(rng, "dresses", [None, "dress", "tops"]),
        "bra_size": _maybe_edge_case(rng, rng.choice([32.0, 34.0, 44.0]), [None, 33.5]),
        "cup_size": _maybe_edge_case(rng, rng.choice("abk"), [None, "", "+", " DD+ "]),
    }


def _patches(rng: random.Random) -> list[dict]:
    timestamps = [_generate_timestamp(rng) for _ in range(8)]
    rows = [
        {
            "user_id": _maybe_edge_case(rng, rng.randrange(2, 15), [None]),
            "item_id": _maybe_edge_case(rng, rng.randrange(5), [None, 99]),
            "rating": _maybe_edge_case(rng, rng.randrange(101) / 10, [None]),
            "patched_at": rng.choice([*timestamps, None]),
        }
        for _ in range(90)
    ]
    return [
        *rows,
        *rows[:5],
        {"user_id": 1, "item_id": 1, "rating": 7.5},
        *[{"user_id": 20, "item_id": 0}] * 30,
    ]


def _generate_rental(rng: random.Random, rental_id: int) -> dict:
    """Generate a rental. To simulate skew, a third of the rentals share one product and context."""
    row = {
        "rental_id": rental_id,
        "user_id": _maybe_edge_case(rng, rng.randrange(120), [None, 0]),
        "product_code": _generate_product_code(rng, rng.randrange(NUM_PRODUCTS + 4)),
        "body_group": _maybe_edge_case(rng, rng.randrange(3), [None, 9, 12, -1]),
        "rented_for": _maybe_edge_case(
            rng,
            rng.choice(["work", "party", "vacation"]),
            [None, "", "Work ", 'a,"b"\nc'],
        ),
        "rating": _maybe_edge_case(
            rng, rng.choice([4.0, 6.0, 8.0, 10.0]), [None, 0.0, 7.37]
        ),
        "fit": rng.choice(_FITS),
        "height_cm": _maybe_edge_case(rng, 150 + 2.54 * rng.randrange(12), [None]),
        "rented_at": _generate_timestamp(rng),
    }
    return (
        row
        if rental_id % 3
        else {**row, "product_code": "1", "body_group": 0, "rented_for": "work"}
    )


def _make_edge_case_rentals() -> list[dict]:
    edge_cases = [
        {"body_group": 1, "rented_for": "unrated", "product_code": "2"},
        {
            "body_group": 1,
            "rented_for": "no_vector",
            "product_code": "41",
            "rating": 8.0,
            "user_id": 500,
        },
        {
            "body_group": 2,
            "rented_for": "zero_vector",
            "product_code": "5",
            "rating": 8.0,
            "user_id": 501,
        },
        {"body_group": 7, "rented_for": "work", "product_code": "42", "rating": 6.0},
    ]
    return [{"rental_id": 5000 + index, **row} for index, row in enumerate(edge_cases)]


def _generate_holdout_rental(rng: random.Random, rental_id: int) -> dict:
    row = _generate_rental(rng, rental_id)
    row |= _maybe_edge_case(
        rng, {}, [{"rented_for": "new"}, {"body_group": 8}, {"product_code": "777"}]
    )
    tag = f"cluster_{row['body_group']}_{rng.choice(['', 'rent_'])}{row['rented_for']}"
    edge_case_tags = [
        None,
        "",
        "cluster_1_",
        "Cluster_1_work",
        "cluster_01_work",
        "cluster_1_rent_rent_work",
        "C1_work",
    ]
    return {**row, "context_tag": _maybe_edge_case(rng, tag, edge_case_tags)}


_REVIEW_FILES = {
    "a.csv": [
        '\ufeff"Product, ID",User ID,Rating,Rented-For,Bra Size,cup size,Size (Scaled),review_text,rating',
        '12,007,8.5,work,34,b,2.5,"Fine, ""really""\nfine",1',
        '12,007,8.5,work,34,b,2.5,"Fine, ""really""\nfine",1',
        "",
        ' 13 ,NA, 1e1 ,,"",b,inf',
        "14,u,x,work,34,b,1,text,1,",
        " ",
        '15,u,1,work,34,b,1,"' + 'quote "" ' * 5000 + '"',
    ],
    "b.csv": [
        "article_id,quality,product_code,rented_for,bra_size,cup_size,size_scaled_0_to_10",
        "1,5.5,123456789012,party,36,c,.5",
        "2,-1,,party,36,c,5.",
        "3,2.25,7,party,36,c,1,2,3",
    ],
    "incomplete.csv": ["product_code,rating,cup_size", "1,2,b"],
    "headless.csv": [None, "1,2,b"],
    "blank_header.csv": ["", "1,2,b", ""],
    "header_only.csv": ["product_id,rating,rented_for,bra_size,cup_size,size_scaled"],
}

_CATALOG_FILES = {
    "b.csv": [
        b" Product Code ,Prod-Name,prod_name",
        b"1,Later,x",
        b'2,"Cr\xeape, ""fin"""',
        b"3,\xc3\xa9",
        b"4,a,b,",
    ],
    "B.csv": [
        b"prod_name,product_code",
        b",0000000001",
        b"",
        b"Short",
        b"Second,1",
        b"Nameless code, ",
    ],
    "c.csv": [b"product_code,colour", b"5,red"],
}


def _make_line_rows(files: Mapping[str, list], column: str) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, column: line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
