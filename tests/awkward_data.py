"""Small tables full of edge cases. All names, titles and malformed records are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from starshelf.sources.csv_records import BOOK_FEED

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
BOOK_HEADER = ",".join(BOOK_FEED.schema.names)

_IDS = [SMALLEST, -7, 0, *range(1, 25), 2**40, LARGEST]
_AUTHORS = [
    None,
    "",
    " ",
    ",",
    "Ana Roe",
    "Ana Roe, Bo Lin",
    "ana roe",
    "Bo Lin,Bo Lin ,",
    "Éli",
]
_TITLES = [
    None,
    "",
    " ",
    "NA",
    "Alpha",
    "alpha",
    "B",
    'A "q"',
    "a\nb",
    "～",
    "😀",
    "x" * 5000,
]
_AVERAGES = [None, *map(Decimal, ["0.00", "2.99", "3.00", "4.25", "4.26", "5.00"])]


def at(minutes: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from 00:00 on Monday, 3 March 2025."""
    return datetime(2025, 3, 3) + timedelta(days=days, minutes=minutes)


def make_book_record(book_id: object, **fields: object) -> str:
    """Build a catalogue CSV record from the given field values, in ``BOOK_HEADER`` order."""
    fields["book_id"] = book_id
    return ",".join(str(fields.get(name, "")) for name in BOOK_FEED.schema.names)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Build every input table, including ties, nulls, extreme ids and malformed files."""
    choice = random.Random(seed).choice

    def make_book(book_id: int | None) -> dict:
        return {
            "book_id": book_id,
            "source_book_id": choice([None, 1, 1, 1, *_IDS[:-4], LARGEST]),
            "id": choice([None, *_IDS]),
            "best_book_id": choice([None, book_id, book_id, book_id, 3, 999]),
            "work_id": choice([None, None, *range(40), LARGEST]),
            "isbn": choice([None, "", None, "", "007", "7", str(book_id)]),
            "authors": choice(_AUTHORS),
            "original_publication_year": choice(
                [None, -715, -10, -1, 0, 9, 2008, 2008, -(2**31)]
            ),
            "title": choice(_TITLES),
            "language_code": choice([None, "", "eng", "eng", "ENG", "eng "]),
            "average_rating": choice(_AVERAGES),
            "ratings_count": choice([None, 0, 1, 4999, 5000, 5000, 2**55]),
        }

    def make_rating(load_no: int) -> tuple:
        timestamp = at(
            choice([0, 29, 30, 60, 90.5, 1439.99]), choice([0, 0, 1, 6, 7, 8, 14, 15])
        )
        user_id = choice([None, 1, 1, 1, *_IDS])
        book_id = choice([None, 1, 1, 1, 555, *_IDS])
        rating = choice([None, -1, 0, 6, 260, *range(1, 6), *range(1, 6), *range(1, 6)])
        return user_id, book_id, rating, load_no, choice([None, *[timestamp] * 9])

    facts = {(choice(_IDS), choice(_IDS)): choice(range(1, 6)) for _ in range(450)}
    facts |= {(100, 100): 4, (101, 100): 4, (102, 101): 5}
    book_ids_by_load = {
        -1: [1, 2, 200, 201],
        0: [3, 3, 202],
        2: [None, 4, 203],
        5: [2, 5, 6, 201, 204, LARGEST],
        2**31 - 1: [1, 201, 205],
    }
    return {
        "books": [make_book(book_id) for book_id in [*_IDS, *range(300, 400)]],
        "fact_rating": [(*key, rating) for key, rating in facts.items()],
        "books_raw": [
            make_book(book_id) | {"load_no": load_no}
            for load_no, book_ids in book_ids_by_load.items()
            for book_id in book_ids
        ],
        "ratings_raw": [
            *[
                make_rating(load_no)
                for load_no in (-(2**31), 0, 3, 2**31 - 1)
                for _ in range(200)
            ],
            (1, 1, 9, 2, at()),
        ],
        "books_csv": _files_to_records(_make_book_files()),
        "ratings_csv": _files_to_records(_make_rating_files()),
        "score_priors": [
            (1, Decimal("4.00"), 5000),
            (2, Decimal("0.01"), 0),
            (LARGEST, Decimal("3.55"), 2**31 - 1),
            (4, Decimal("2.50"), 1),
        ],
    }


def _make_book_files() -> dict[int, list[str | None]]:
    return {
        -5: [
            f"{BOOK_HEADER},title,extra",
            "   ",
            make_book_record(
                500, id=2, title='"A, ""B""\nC"', isbn="007", average_rating="4.005"
            )
            + ",x",
            make_book_record(
                "5.01e2",
                id="3.0",
                authors=r'5" nails\ ',
                original_publication_year=" -7 ",
            ),
            make_book_record(502, id=1, title='"never closed, at all'),
            "4,503",
        ],
        1: [
            BOOK_HEADER,
            make_book_record(1, id="NA"),
            make_book_record(500, id=5, title="Ignored"),
        ],
        2: [BOOK_HEADER],
        3: [None, make_book_record(504)],
        4: [BOOK_HEADER.replace("isbn13", "ISBN13"), make_book_record(505)],
        5: [BOOK_HEADER, make_book_record(506) + ","],
        6: [
            BOOK_HEADER,
            make_book_record(507, average_rating="9.995"),
            make_book_record(507),
        ],
        7: [BOOK_HEADER, make_book_record(508, original_publication_year=2**31)],
        8: [BOOK_HEADER, make_book_record(509), make_book_record(509)],
        9: [BOOK_HEADER, make_book_record('""'), make_book_record(510)],
        LARGEST: [
            BOOK_HEADER,
            make_book_record(SMALLEST, id=LARGEST),
            make_book_record(511, id=1),
        ],
    }


def _make_rating_files() -> dict[int, list[str | None]]:
    header = "user_id,book_id,rating"
    return {
        SMALLEST: [
            header,
            "1,1,5",
            "1,2,5",
            "2,1,3",
            "2,1,4",
            "2,1,6",
            "",
            ",,",
            "3,1",
            "3,,9",
        ],
        0: [
            '"rating",book_id,"user_id"',
            '"2",1,1',
            "4.0,+3, 7 ",
            f"1e0,{LARGEST},{SMALLEST}",
        ],
        1: [header],
        2: [None, "1,1,1"],
        3: [f"{header},rating", "1,1,1,five"],
        4: [f"{header},é,Z,a,Z", "1,1,1"],
        5: [header, "1,1,1", "1,1,4.5"],
        6: [header, "1,1,1,"],
        7: [header, f"{LARGEST + 1},1,1"],
        8: ["user_id, book_id,rating", "1,1,1"],
        LARGEST - 1: [header, "1,2,4", f"9,5,{2**40}", "9,5,n/a", "9,5,2"],
        LARGEST: [header, "1,2,1"],
    }


def _files_to_records(files: dict[int, list[str | None]]) -> list[tuple]:
    return [
        (file_id, 3 * index, text)
        for file_id, texts in files.items()
        for index, text in enumerate(texts)
        if text is not None
    ]
