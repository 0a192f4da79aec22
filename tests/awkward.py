"""Small source tables randomly generated from edge-case values. All names, notes and malformed text are synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import product

from casemirror.defaults import CASE_TABLES, REFERENCE_TIME
from tests.support import (
    DATE,
    FLAG,
    ID,
    INT,
    SCHEMAS,
    TEXT,
    TEXT_ARRAY,
    TIME,
    sanitize_record,
)

LAST_LOAD = datetime(2022, 8, 12, 12, 30, 41)
CUTOFF = datetime(2022, 8, 12, 1)
ONE_MICROSECOND = timedelta(microseconds=1)

IDS = [0, 1, 2, 3, -4, 2**40, 2**62, *range(5, 400)]
CASE_NUMBERS = [
    "18-1",
    "18-1",
    "18-1 ",
    " 18-1",
    "19-2",
    "20-3\t",
    "20-3;",
    "21-4",
    "21-a",
    "21-A",
    "17-5",
    "22-6",
    "",
    " ",
]
CASE_NUMBERS += [f"19-{number}" for number in range(10, 30)]
TEXT_SAMPLES = [
    "",
    " ",
    "COVID vaccine",
    "recovered from a VACANT lot",
    "covid",
    "foil, a straw and blue tablets",
    "Fentanyl and methamphetamine",
    " sepsis ",
    "Sepsis",
    'said "no", then\r\nleft\\',
    "it’s\tcafé 👍\r",
    "\U0001f44d" * 255,
    "long " * 60,
    "ｚ",
]
VALUES_BY_TYPE = {
    ID: [*IDS[:14], 0, 1, 999],
    INT: [0, 1, 17, 18, 120, 121, -1, 999],
    TEXT: TEXT_SAMPLES,
    FLAG: [True, False, False],
    DATE: [
        date(1900, 1, 1),
        date(2000, 2, 29),
        date(2017, 12, 31),
        date(2018, 2, 28),
        date(2021, 12, 15),
    ]
    + [
        date(2021, 12, 16),
        date(2022, 1, 1),
        date(2022, 1, 3),
        date(2022, 8, 31),
        date(2022, 9, 2),
    ],
    # DST transitions in the test session's time zone: the first timestamp is nonexistent, the second ambiguous.
    TIME: [
        datetime(2022, 3, 13, 2, 30),
        datetime(2021, 11, 7, 1, 30),
        datetime(2018, 1, 1),
        CUTOFF - ONE_MICROSECOND,
        CUTOFF,
    ]
    + [
        CUTOFF + timedelta(hours=6),
        CUTOFF + timedelta(hours=12) + ONE_MICROSECOND,
        REFERENCE_TIME,
        REFERENCE_TIME + timedelta(minutes=90),
    ],
    TEXT_ARRAY: [
        [],
        [None],
        ["A"],
        ["A", "A"],
        ["B", None, "A"],
        ["a", "?"],
        ["C", "B"],
    ],
}
VALUES_BY_COLUMN = {
    "case_num": CASE_NUMBERS,
    "c_case_num": ["C18-1", "18-1", None],
    "case_number": CASE_NUMBERS[:16],
    "certificate_id": IDS[:45],
    "name_id": IDS[:90],
    "birth_date": [date(1900, 1, 1), date(2000, 2, 29), date(2022, 9, 2)],
    "first_name": ["Ana", " ana", "Anna", "Éna", "Ena", "", "Jo"],
    "last_name": ["Vek", "vek ", "Veck", "Vke", "V👍k", ""],
    "code": ["A", "B", "C", "a"],
    "description": [
        "Unknown",
        "Natural",
        "Accident",
        "Pending",
        "Other",
        "other",
        "",
        "Child’s",
    ],
    "county": ["Ash", " ash ", "ÉLM", "élm", "", " ", "unknown"],
    "latitude": [
        "0.29",
        " 0.30 ",
        "0.285",
        "-0.001",
        "90",
        "90.01",
        "39,5",
        "N/A",
        "0.29\n",
    ],
    "longitude": ["-144.005", "-144.01", "-144", "180", "999", ".5"],
    "analyte": [
        "fentanyl",
        " Fentanyl ",
        "ETHANOL",
        "cocaine",
        "Δ9-THC",
        "morphine\t",
        "",
        " ",
    ],
    "result_text": [
        "1",
        " 2.5 ",
        "-3",
        "0",
        ".5",
        "5.",
        "+1e3",
        "1e-999",
        "1e999",
        "1\n",
        "007",
        "Positive",
    ]
    + [" POSITIVE", "NaN", "Infinity", "1d", "$5", "1,000", "<0.01", "", "١"],
    "units": ["ng/mL", "µg/L", "μg/L", "g/100mL", "NG/ML"],
    "specimen": ["Blood", "heart BLOOD", "Urine"],
    "table_name": [
        "tox_results",
        "tox_results",
        "TOX_RESULTS",
        "cases",
        "Cases",
        "addresses",
    ],
    "table_id": IDS[:150],
}


def generate_edge_case_records(seed):
    """Generate dirty records for every source table. Ids are unique only where the source guarantees it."""
    rng = random.Random(seed)

    def generate_records(table, count):
        def sample_value(field):
            return (
                None
                if rng.random() < 0.1
                else rng.choice(
                    VALUES_BY_COLUMN.get(field.name) or VALUES_BY_TYPE[field.type]
                )
            )

        return [
            {field.name: sample_value(field) for field in SCHEMAS[table]} | {"id": key}
            for key in IDS[:count]
        ]

    row_counts = {
        "cases": 70,
        "person_names": 80,
        "addresses": 12,
        "death_certificates": 40,
        "death_causes": 220,
    }
    tables = {
        name: generate_records(name, count)
        for name, count in (row_counts | {"code_items": 13, "tox_results": 300}).items()
    }
    # Random sampling alone yields too few overdoses among the cases that have laboratory results.
    for case, certificate in zip(
        tables["cases"][:8], tables["death_certificates"], strict=False
    ):
        case["certificate_id"], certificate["drug_related"] = certificate["id"], True
    positives = product(IDS[:4], ["cocaine", "Δ9-THC", ""])
    for result, (case_id, analyte) in zip(
        tables["tox_results"], positives, strict=False
    ):
        result.update(
            case_id=case_id, analyte=analyte, result_text="Positive", is_deleted=False
        )

    synced = [
        sanitize_record(result) for result in rng.sample(tables["tox_results"], 240)
    ]
    stale = [
        result | {"id": rng.choice([None, 998, *IDS[:60]])}
        for result in generate_records("tox_results", 40)
    ]
    tables["tox_results_copy"] = synced + synced[:20] + stale + stale[:5]
    audits = generate_records("audits", 300)
    tables["audits"] = audits + rng.choices(audits, k=60)
    tables |= _generate_control_records(rng)
    for records in tables.values():
        rng.shuffle(records)

    tables["scene_reports"] = generate_records("scene_reports", 30)
    results = tables["tox_results"][:3]
    tables["tox_result_writes"] = [
        {
            "write_id": write_id,
            "written_at": rng.choice(VALUES_BY_TYPE[TIME]),
            "removed": not state,
        }
        | state
        | {"id": rng.choice([997, 998, *(result["id"] for result in results)])}
        for write_id, state in zip(
            IDS,
            rng.choices([{}, *results, sanitize_record(results[0])], k=90),
            strict=False,
        )
    ]
    return tables


def _generate_control_records(rng):
    choice = rng.choice
    ages = [
        timedelta(hours=1),
        timedelta(hours=6),
        timedelta(hours=6) + ONE_MICROSECOND,
        timedelta(days=30),
        timedelta(days=31),
    ]
    table_mappings = [("dbo", name, name) for name in CASE_TABLES] + [
        ("dbo", "TOX_RESULTS", "Lab [2]")
    ]
    table_mappings += [
        (
            choice(["o1", "O1", "DBO", None]),
            choice([f"t{n}", f"T{n}", None]),
            f"O1_t{n}",
        )
        for n in range(40)
    ]
    manifest = [
        {
            "to_table": to_table,
            "to_schema": choice(["mirror", "mirror", "Mirror", None]),
            "from_schema": from_schema,
            "from_table": from_table,
            "from_rows": choice([5, 5, 7, None]),
            "to_rows": choice([5, 5, 5, 5, 0, None]),
            "replace_table": choice([True, False, False, None]),
            "replace_keys": choice([True, False, None]),
            "replace_updated": choice([True, False, None]),
            "id_column": choice(["id", None]),
            "last_update_datetime": choice(
                [None, *(REFERENCE_TIME - age for age in ages * 2)]
            ),
        }
        for from_schema, from_table, to_table in table_mappings
    ]

    logged_tables = [name for _, _, name in table_mappings if name != "tox_results"] + [
        "CASES",
        "o1_T1",
        "unlisted",
    ]
    log = [
        (
            choice(logged_tables),
            choice([5, 5, -5, 0]),
            choice(VALUES_BY_TYPE[TIME]).replace(microsecond=0),
        )
        for _ in range(120)
    ]
    log += [
        ("TOX_results", 5, LAST_LOAD),
        ("tox_results", 0, REFERENCE_TIME),
        ("tox_results", -2, REFERENCE_TIME),
    ]

    live_types = [
        ("int", None, 10, 0),
        ("INT", None, None, None),
        ("nvarchar", 255, None, None),
    ]
    live_types += [
        ("nvarchar", -1, None, None),
        ("nvarchar", 0, None, None),
        ("decimal", None, 10, 2),
    ]
    live_types += [("decimal", None, None, 2), ("decimal", None, 18, 0)]
    declared_types = [
        "INTEGER",
        "int",
        "NVARCHAR(255)",
        "nvarchar( max )",
        "NVARCHAR(MAX)",
        "DECIMAL(10, 2)",
    ]
    declared_types += [
        "DECIMAL",
        "CHAR(007)",
        "NCHAR(1234567890)",
        "VARCHAR",
        "BIT",
        "DATETIME",
        "FLOAT",
    ]
    declared_types += ["DATE\n", "BIGINT"]
    catalog = []
    for entry in manifest:
        source = (
            entry["from_schema"] or "o1",
            choice([str.lower, str.upper])(entry["from_table"] or "gone"),
        )
        for column in rng.sample(
            ["id", "ID", "case_num", "death_record_id", "Age (years)"],
            choice([0, 1, 2, 4]),
        ):
            source_type = choice(live_types)
            position = choice([1, 2, 3])
            for constraint in choice(
                [[None], [None], [None], ["pk"], ["pk", "fk"], [None, "fk"]]
            ):
                catalog.append(
                    ("source", *source, column, position, *source_type, constraint)
                )
            target_type = source_type if rng.random() < 0.9 else choice(live_types)
            catalog.append(
                ("target", "MIRROR", entry["to_table"], column, 1, *target_type, None)
            )
        for column in rng.sample(["id", "case_num", "dropped"], choice([0, 1, 2])):
            catalog.append(
                (
                    "declared",
                    *source,
                    column,
                    1,
                    choice(declared_types),
                    None,
                    None,
                    None,
                    None,
                )
            )
    catalog = {(*row[:4], row[-1]): row for row in catalog}.values()

    def to_records(table, tuples):
        return [
            dict(zip(SCHEMAS[table].names, values, strict=True)) for values in tuples
        ]

    return {
        "table_list": manifest,
        "copy_log": to_records("copy_log", log),
        "catalog_columns": to_records("catalog_columns", catalog),
    }
