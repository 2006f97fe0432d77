"""Generate a small dataset covering the edge cases that the input tables allow.

All data, including identity document numbers and corrupted values, is synthetic. The data is skewed: one hot key
of each kind holds about a third of the rows, as does one group of duplicates. Timestamps and amounts are drawn
from short lists, so that ties and exact boundary values are common.
"""

import csv
import datetime
import io
import random
from collections.abc import Sequence

from claimtally.sources.schema import REQUIRED_COLUMNS

_AMOUNTS = [
    "0",
    "0.50",
    "12.5",
    "12.50",
    "100.00",
    "1.005",
    "-0.50",
    "-300.00",
    "999.99",
    "12500.00",
    "25000",
]
_EDGE_CASE_AMOUNTS = [
    " 7.25 ",
    "+.5",
    "1.25E+02",
    "3.",
    "$9",
    "1,234.50",
    "12 USD",
    "NaN",
    "\t5",
    "5\n",
    " ",
    "٣",
    "1e16",
]
_EDGE_CASE_TIMESTAMPS = [
    "03/04/2021 10:00",
    "2021-02-30T08:00:00Z",
    "0000-00-00T00:00:00Z",
    "2022-01-01T24:00:00Z",
    "2022",
]
_EDGE_CASE_DATES = [
    "1961-00-00",
    "unknown",
    "2021-02-29",
    "2020-1-5",
    "2020-01-05 ",
    "01/09/1998",
]
_ENCOUNTER_CLASSES = [
    "inpatient",
    "emergency",
    "emergency",
    "ambulatory",
    "wellness",
    "home",
    "Inpatient",
    "snf ",
]
_NOTES = [
    "Scan",
    "scan ",
    'Dose, "high"',
    "two\nlines",
    "a\r\nb",
    "back\\slash\\",
    "\tñ€",
    "ｚ",
    "\U0001f600",
]
_DAY_OFFSETS = [
    0,
    1,
    30,
    31,
    60,
    61,
    90,
    180,
    364,
    365,
    366,
    395,
    400,
    729,
    730,
    731,
    760,
    1095,
    1096,
    1127,
    1200,
]


class _DataGenerator(random.Random):
    def pick(self, values: Sequence, edge_cases: Sequence = ()) -> str | None:
        """Sample from ``values``, skewed toward the first; occasionally return a null, empty or edge-case value."""
        draw = self.random()
        if draw < 0.12:
            return self.choice([None, "", *edge_cases])
        return values[0] if draw < 0.42 else self.choice(values)

    def instant(self) -> datetime.datetime:
        offset = datetime.timedelta(
            days=self.choice(_DAY_OFFSETS),
            seconds=self.choice([0, 0, 1, 43_200, 86_399]),
        )
        return datetime.datetime(2022, 1, 1) + offset

    def time(self) -> str | None:
        return self.pick(
            [f"{self.instant():%Y-%m-%dT%H:%M:%SZ}"], _EDGE_CASE_TIMESTAMPS
        )

    def date(self) -> str | None:
        return self.pick(
            [f"{self.instant():%Y-%m-%d}"],
            [*_EDGE_CASE_DATES, "9999-12-31", "1900-01-01"],
        )

    def amount(self) -> str | None:
        return self.pick(
            [f"{self.lognormvariate(4, 2):.2f}", *_AMOUNTS], _EDGE_CASE_AMOUNTS
        )

    def with_repeats(self, rows: list[dict], num_hot_duplicates: int) -> list[dict]:
        rows = (
            rows + self.sample(rows, len(rows) // 10) + [rows[-1]] * num_hot_duplicates
        )
        self.shuffle(rows)
        return rows


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight tables."""
    gen = _DataGenerator(seed)
    patient_ids = [f"p{index}" for index in range(35)]
    payer_ids = [f"y{index}" for index in range(6)]
    visit_ids = [f"e{index}" for index in range(400)]
    codes = ["7", "007", *(f"c{index}" for index in range(14))]

    def make_patient(patient_id: str) -> dict:
        birthdate = f"{gen.randrange(1930, 2027)}-{gen.choice(['01-01', '04-15', '04-16', '12-31'])}"
        return {
            "id": patient_id,
            "birthdate": gen.pick([birthdate], _EDGE_CASE_DATES),
            "deathdate": gen.choice([None, None, gen.date()]),
            "drivers": gen.choice(
                [None, "", f"N{gen.randrange(14)}", f"N{gen.randrange(14)}"]
            ),
            "passport": gen.choice(
                [None, f"N{gen.randrange(14)}", f"N{gen.randrange(14)}"]
            ),
            "gender": gen.pick(["F", "M", "f", "M "]),
            "county": gen.pick(["North", "South", "north"]),
        }

    def make_visit(visit_id: str) -> dict:
        start = gen.time()
        return {
            "id": visit_id,
            "start": start,
            "stop": gen.choice([start, start, gen.time()]),
            "patient": gen.pick(
                patient_ids[:25] + patient_ids[-1:], ["P0", "stranger"]
            ),
            "organization": gen.pick(
                [f"o{index}" for index in range(6)], [f"only-{visit_id}"]
            ),
            "payer": gen.pick(payer_ids, ["y9"]),
            "encounterclass": gen.pick(_ENCOUNTER_CLASSES),
            "total_claim_cost": gen.amount(),
            "payer_coverage": gen.amount(),
            "reasoncode": gen.choice([None, *codes]),
        }

    def make_condition() -> dict:
        return {
            "start": gen.date(),
            "stop": gen.choice([None, gen.date(), gen.date()]),
            "patient": gen.pick(patient_ids, ["stranger"]),
            "encounter": gen.pick(visit_ids, ["lost"]),
            "code": gen.pick(codes),
            "description": gen.pick(_NOTES[:4]),
        }

    def make_transaction(index: int) -> dict:
        return {
            "id": f"l{index}",
            "claimid": gen.pick([f"k{claim}" for claim in range(150)]),
            "chargeid": gen.pick([str(charge) for charge in range(100)]),
            "patientid": gen.pick(patient_ids),
            "type": gen.pick(
                ["CHARGE", "CHARGE", "PAYMENT", "ADJUSTMENT", "TRANSFERIN"],
                ["charge", "CHARGE "],
            ),
            "amount": gen.amount(),
            "method": gen.pick(["ECHECK", "CASH", "echeck"]),
            "fromdate": gen.time(),
            "todate": gen.time(),
            "procedurecode": gen.pick(["9", "009", "10", "11"], [f"rare{index}"]),
            "units": gen.pick(["1", "2", "3", "0.5"], ["0", "-2", "x"]),
            "notes": gen.pick(_NOTES),
            "payments": gen.choice([None, None, gen.amount()]),
            "adjustments": gen.choice([None, None, None, None, gen.amount()]),
            "appointmentid": gen.pick(visit_ids, ["lost"]),
        }

    def make_enrollment_span() -> dict:
        return {
            "patient": gen.pick(patient_ids),
            "start_date": gen.date(),
            "end_date": gen.date(),
            "payer": gen.pick(payer_ids),
        }

    def make_change(change_id: int) -> dict:
        visit_id = gen.choice(
            [visit_ids[0], gen.choice(visit_ids[:40]), f"new{gen.randrange(8)}"]
        )
        is_delete = gen.random() < 0.3
        return {
            "change_id": change_id,
            "changed_at": datetime.datetime(
                2025, 7, gen.randint(1, 3), tzinfo=datetime.timezone.utc
            ),
            "change_type": (
                "DELETE" if is_delete else gen.choice(["UPSERT", "UPSERT", "delete"])
            ),
            **({"id": visit_id} if is_delete else make_visit(visit_id)),
        }

    payer_names = ["Plan", "NO_INSURANCE", "Plan", "Plan", None, 'The "Best", Inc']
    ownerships = ["PRIVATE", "GOVERNMENT", "GOVERNMENT", "", "GOVERNMENT", None]
    return {
        "patients": gen.with_repeats(
            [make_patient(patient_id) for patient_id in patient_ids], 18
        ),
        "payers": [
            dict(zip(("id", "name", "ownership"), row))
            for row in zip(payer_ids, payer_names, ownerships)
        ],
        "encounters": gen.with_repeats(
            [make_visit(visit_id) for visit_id in visit_ids], 200
        ),
        "conditions": gen.with_repeats([make_condition() for _ in range(500)], 250),
        "claims_transactions": gen.with_repeats(
            [make_transaction(index) for index in range(900)], 450
        ),
        "payer_transitions": gen.with_repeats(
            [make_enrollment_span() for _ in range(150)], 75
        ),
        "encounter_changes": gen.with_repeats(
            [make_change(change_id) for change_id in gen.sample(range(999), 90)], 45
        ),
        "export_files": _make_export_files(gen),
    }


def make_blank_tables() -> dict[str, list[dict]]:
    """Generate rows for all eight tables with only the required fields set."""
    id_rows = [{"id": "1"}, {"id": "2"}]
    return {
        **dict.fromkeys(["patients", "encounters", "claims_transactions"], id_rows * 2),
        **dict.fromkeys(["conditions", "payer_transitions"], [{}, {}]),
        "payers": id_rows,
        "encounter_changes": [
            {
                "id": "1",
                "change_id": 1,
                "changed_at": datetime.datetime(2025, 7, 1),
                "change_type": "",
            }
        ],
        "export_files": [{"file_id": 1, "export_id": 1, "file_name": "", "body": ""}],
    }


def _make_export_files(gen: _DataGenerator) -> list[dict]:
    files = [{"export_id": 0, "file_name": "Patients.csv", "body": "\n"}]
    for export_id in range(1, 25):
        for table, required_columns in REQUIRED_COLUMNS.items():
            if gen.random() < 0.95:
                files.append(
                    {
                        "export_id": export_id,
                        "file_name": f"{table}.csv",
                        "body": _make_csv_body(gen, required_columns),
                    }
                )
    return [{"file_id": file_id, **file} for file_id, file in enumerate(files)]


def _make_csv_body(gen: _DataGenerator, required_columns: Sequence[str]) -> str:
    extra_columns = gen.sample(
        ["fee (€)", "región", "a b", "A-B", "", "two\nlines", "x²\U0001f600"],
        gen.randint(0, 3),
    )
    header = [
        gen.choice([name, name.upper()])
        for name in required_columns
        if gen.random() < 0.98
    ] + extra_columns
    gen.shuffle(header)
    rows = [[gen.pick(_NOTES) for _ in header] for _ in range(gen.randint(0, 4))]
    buffer = io.StringIO()
    quoting = gen.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_end = gen.choice(["\n", "\r\n"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
        [header, *rows]
    )
    body = buffer.getvalue()
    misquoted_row = '"a"b' + "," * (len(header) - 1)
    malformed_bodies = [
        "",
        body + '"cut off',
        body + line_end,
        body + "short",
        '"' + body,
        body + misquoted_row,
    ]
    return (
        gen.choice(malformed_bodies)
        if gen.random() < 0.2
        else gen.choice([body, body.removesuffix(line_end)])
    )
