"""Small synthetic test tables in which nearly every value is an edge case.

Values are sampled from short lists to produce frequent duplicate keys, ties and code collisions.
"""

import random
from datetime import timedelta
from pathlib import Path

from tests.support.rows import at, write_tables

CODES = [
    *(
        None,
        "",
        " ",
        "000",
        "000000000000",
        "4011",
        "04011",
        " 4011 ",
        "4011\n",
        "4011\t",
    ),
    *("PLU-7", "plu-7", " PLU-7", "épi-1", "ÉPI-1", "3005e3", "４０１１", "40*", "-5"),
    *(
        "036000291452",
        "36000291452",
        "036000291453",
        "96385074",
        "1234567890123456789012",
    ),
    *(str(number) for number in range(500, 560)),
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    'say "hi", then\\',
    "two\r\nlines",
    "#1",
    "～",
    "😀",
]
BRANDS = [None, "", "Acme", " ACME ", "Bío", "Acme"]
NAME_WORDS = (
    "Organic oat Bar crème 7 tea red mint lime salt sea raw big old new pie".split()
)
SIZES = [
    None,
    "",
    "each",
    "500 g",
    "0.5KG",
    "17.6 oz",
    "6x355ml",
    " 2 X 1.065 L ",
    "0 g",
    "1 lb",
]
SUPPLIERS = [None, "", " ", "Elm Foods", "ELM FOODS ", "Oak/Co", "Érable", "Elm Foods"]
ORDER_CODES = [
    None,
    "",
    "N/A",
    "0",
    "k1",
    " K1",
    *(f"K{number}" for number in range(2, 90)),
]
MONEY = [
    None,
    0.0,
    -0.0,
    -1.5,
    0.00004,
    0.1,
    0.7,
    1.0,
    1.005,
    2.5,
    2.5,
    3.33335,
    4.0,
    30.0,
    1e9,
]
SUB_DEPTS = [None, "", "100", "20", "20", "20 "]
SALE_TIMES = [
    None,
    *map(
        at,
        ("1970-01-01", "2022-01-31 12:00", "2023-01-31 23:59:59.999999", "2023-02-01"),
    ),
    *map(
        at,
        (
            "2023-02-28 09:00",
            "2023-03-12 02:30",
            "2023-04-30 10:00",
            "2024-01-31 08:00",
        ),
    ),
    *map(at, ("2024-01-31 20:00", "2024-02-01", "2024-03-10 02:30", "2037-01-01")),
]
TIMES = [
    at("2024-02-01") + timedelta(days=days, microseconds=micros)
    for days in (0, 14, 28, 29, 43, 60, 90)
    for micros in (-1, 0)
]
NUMBER_CELLS = [
    "",
    " ",
    "12",
    " 3 ",
    "2.5",
    "$4.00",
    "$-1",
    "-$1",
    "3,49",
    "NaN",
    "1.",
    "9" * 10,
]
SHEET_HEADERS = [
    "Vendor:\t Elm \textra",
    "Vendor:\tOak",
    "Vendor:\t ",
    "Vendor:",
    "To:\tX",
]
STORE_IDS = [12, 12, 9, 6, 1, 13]
STORES = [
    *((12, "ab", "Ash"), (9, "vic", "Vale"), (6, "ptc", "St. Pier")),
    *((1, "hl", "Hill"), (14, "lk", "Lake")),
]
TAX_CODES = [None, 2, 2, 3, 5, 7, 10]
TAX_LABELS = [
    *((12, 2, "GST"), (9, 2, "GST"), (9, 7, "PST")),
    *((6, 5, "HST"), (1, 2, "GST"), (1, 3, "GST")),
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Generate the tables from ``seed``, write them to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    inventory = [_random_key(rng) | _random_state(rng) for _ in range(400)]
    for row in rng.sample(inventory, 150):
        column, value = rng.choice(list(_random_state(rng).items()))
        inventory += [row, row | {column: value}]
    changes = [
        _random_change(rng, change_id, inventory) for change_id in range(-5, 400)
    ]
    quotes = [_random_quote(rng) for _ in range(300)]
    return write_tables(
        output_dir,
        inventory=inventory,
        inventory_changes=rng.sample(changes * 2, 2 * len(changes)),
        tax_links=[
            _random_key(rng) | {"tax_code": rng.choice(TAX_CODES)} for _ in range(120)
        ],
        family_lines=[(1, 0, "Teas"), (1, 1, None), (2, 0, "Teas"), (9, 9, "")],
        stores=STORES,
        tax_labels=TAX_LABELS,
        vendor_quotes=[
            row | {"line_id": n} for n, row in enumerate(quotes + quotes[:60])
        ],
        price_sheets=[
            (sheet_id, TIMES[0], _random_sheet(rng)) for sheet_id in range(40)
        ],
    )


def _random_key(rng: random.Random) -> dict:
    item_pk = rng.choice([rng.randrange(-2, 70)] * 7 + [2**40])
    return {
        "item_pk": item_pk,
        "item_cpk": rng.randrange(2),
        "store_id": rng.choice(STORE_IDS),
    }


def _random_name(rng: random.Random) -> str | None:
    n_words = rng.choice([0, 1, 3, 3, 4, 5, 9, 10, 11, 14])
    return " ".join(rng.sample(NAME_WORDS[: n_words + 2], n_words)) or rng.choice(TEXTS)


def _random_state(rng: random.Random) -> dict:
    choices = {
        "upc": CODES,
        "brand": BRANDS,
        "name": [_random_name(rng)],
        "size": SIZES,
        "department": [None, "", "Grocery", "SNACKS", "Grocery "],
        "sub_dept": SUB_DEPTS,
        "sub_dept_name": TEXTS,
        "family_pk": [None, 1, 1, 2],
        "family_cpk": [None, 0, 0, 1],
        "linked_item": CODES + TEXTS,
        "discontinued": [None, True, False, False, False, False],
        "last_sold_at": SALE_TIMES[: rng.choice([4, 7, 9, len(SALE_TIMES)])],
        "cost": MONEY,
        "retail": MONEY,
        "supplier": SUPPLIERS,
        "supplier_code": ORDER_CODES,
        "case_pack": [None, 0, 1, 6, 12],
    }
    return {column: rng.choice(options) for column, options in choices.items()}


def _random_change(rng: random.Random, change_id: int, inventory: list[dict]) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": rng.choice(TIMES),
        "deleted": rng.random() < 0.2,
    }
    existing_row = rng.choice(inventory[:40])
    return metadata | rng.choice(
        [
            existing_row,
            _random_key(rng),
            _random_key(rng) | _random_state(rng),
            existing_row | _random_state(rng),
        ]
    )


def _random_quote(rng: random.Random) -> dict:
    choices = {
        "vendor": SUPPLIERS,
        "upc": CODES + CODES[:15] + ["999", "unknown"] * 15,
        "description": [_random_name(rng)],
        "size_uom": SIZES,
        "new_case_pack": [None, 1, 6, 12],
        "new_cost": MONEY,
        "new_retail": MONEY + [None] * 10,
        "srp": MONEY,
        "new_supplier": SUPPLIERS,
        "new_supplier_code": ORDER_CODES,
        "new_sub_dept": SUB_DEPTS,
        "new_sub_dept_name": TEXTS,
        "new_tax": [None, "", "GST", "gst"],
        "quoted_at": TIMES,
    }
    return {column: rng.choice(options) for column, options in choices.items()}


def _random_sheet(rng: random.Random) -> str | None:
    header = rng.choice(SHEET_HEADERS)
    lines = [header, "upc\tdescription"]
    for _ in range(rng.randrange(20)):
        numeric_cells = [
            rng.choice([rng.choice(NUMBER_CELLS), "", ""]) for _ in range(4)
        ]
        cells = [
            rng.choice(CODES) or "",
            '"half quoted',
            " 1 kg",
            *numeric_cells,
            "",
            "",
            "",
            "",
            "",
        ]
        line = "\t".join(cells)
        lines.append(
            rng.choice([line] * 6 + [line + "\t", line + "\r", " \t ", "", "a note"])
        )
    body = rng.choice(["\n", "\r\n"]).join(lines)
    return rng.choice([body] * 4 + [body + "\n", header + "\r", "", None])
