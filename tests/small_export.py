"""A synthetic CSV export small enough to verify its expected reports by hand."""

from pathlib import Path

EXPORT_FILES = {
    "patients": """\
Id,BIRTHDATE,GENDER,Home County
p1,2000-03-01,F,North
p2,1950-01-01,M,North
p3,1983-12-31,F,
p4,,M, South
""",
    "payers": """\
Id,NAME,OWNERSHIP
y0,NO_INSURANCE,GOVERNMENT
y1,Public Plan,GOVERNMENT
y2,Acme Health,PRIVATE
y3,Zero Plan,PRIVATE
""",
    "encounters": """\
Id,START,PATIENT,PAYER,ENCOUNTERCLASS,TOTAL_CLAIM_COST,PAYER_COVERAGE
e1,2017-01-10T08:00:00Z,p1,y2,ambulatory,100.50,80.00
e2,2017-06-01T09:30:00Z,p2,y1,inpatient,1000.00,900.00
e3,2018-03-01T00:00:00Z,p2,y1,ambulatory,,10.00
e4,2016-12-31T22:15:00Z,p4,y0,emergency,300.00,0.00
e5,2017-09-09T12:00:00Z,p9,y9,ambulatory,200.00,
e6,2017-02-02T10:00:00Z,p1,y3,wellness,0.00,0.00
""",
    "conditions": """\
PATIENT,ENCOUNTER,CODE,DESCRIPTION
p2,e2,11,Alpha
p2,e2,22,Beta
p2,e3,11,Alpha
p1,e1,11,Alpha
p1,e9,33,Gamma
""",
    "claims_transactions": """\
TYPE,PROCEDURECODE,AMOUNT,PAYMENTS,NOTES
CHARGE,007,100.00,,Zeta scan
CHARGE,007,50.50,,alpha scan
CHARGE,,25.00,,no code
CHARGE,900,,,"Dose, ""high"" once"
PAYMENT,007,,140.00,
OTHER,007,999.00,10.00,
""",
}

EXPECTED_REPORTS = {
    "by_encounter_class": """\
encounter_class,encounters,total_cost,avg_cost,payer_covered,patient_responsibility,pct_of_total_cost
inpatient,1,1000.0,1000.0,900.0,100.0,62.5
ambulatory,3,301.0,150.0,90.0,21.0,18.8
emergency,1,300.0,300.0,0.0,300.0,18.7
wellness,1,0.0,0.0,0.0,0.0,0.0
""",
    "by_payer": """\
payer_name,payer_type,encounters,total_cost,payer_covered,patient_responsibility,pct_covered
Public Plan,Government,2,1000.0,910.0,100.0,91.0
NO_INSURANCE,Uninsured,1,300.0,0.0,300.0,0.0
,Private,1,200.0,,,
Acme Health,Private,1,101.0,80.0,21.0,79.6
Zero Plan,Private,1,0.0,0.0,0.0,
""",
    "top_conditions_by_cost": """\
condition,snomed_code,patients,condition_records,encounter_cost
Alpha,11,2,3,1101.0
Beta,22,1,1,1000.0
""",
    "high_cost_patients": """\
patient_id,gender,age,encounters,total_cost,pct_of_total_cost
p2,M,68,2,1000.0,71.4
p4,M,,1,300.0,21.42
p1,F,17,2,101.0,7.18
p3,F,34,0,0.0,0.0
""",
    "top_procedures_by_charges": """\
procedure_code,description,claim_lines,total_charged
007,alpha scan,2,151.0
900,"Dose, ""high"" once",1,
""",
    "cost_by_age_sex": """\
age_band,gender,patients,total_cost,avg_cost_per_patient
0-17,F,1,101.0,101.0
18-34,F,1,0.0,0.0
65+,M,2,1300.0,650.0
""",
}


def write_export(export_dir: Path, **overrides: str | None) -> str:
    """Write the export's CSV files. Each override replaces a file's contents, or omits the file if None."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, text in {**EXPORT_FILES, **overrides}.items():
        if text is not None:
            (export_dir / f"{name}.csv").write_bytes(text.encode())
    return str(export_dir)


def read_report_text(report_dir: Path) -> str:
    """Concatenate a report's part files in filename order, keeping only the first header."""
    parts = [
        part.read_bytes().decode().split("\n", 1)
        for part in sorted(report_dir.glob("part-*"))
    ]
    assert len({header for header, _ in parts}) == 1
    return parts[0][0] + "\n" + "".join(records for _, records in parts)
