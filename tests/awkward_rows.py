"""Synthetic, deliberately malformed rows that cover edge cases in every table."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from cytospark.schema import MEASUREMENTS
from cytospark.vocabulary import CORE_NAMESPACE, TRIPLE_COLUMNS

NAN, INF = float("nan"), float("inf")
END_OF_DAY_TIMESTAMP = datetime(2026, 3, 3, 23, 59, 59, 999_999, UTC)
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 12, 0, tzinfo=UTC)

CSV_FILES = [
    None,
    "",
    "\n\r\n\n",
    "\N{BYTE ORDER MARK}",
    "id,diagnosis,radius_mean\n",
    '\N{BYTE ORDER MARK}\r\n\n"id ", diagnosis\t,radius_mean,radius_mean,\r\n1,M,1.5,9,\r\n\r\n2,B',
    'id,"diagnosis\n1,M\n2,B\n',
    "diagnosis,area_mean\nM,4\n",
    "ID,Diagnosis,only_here,UNNAMED 3\n1,M,1,2\n2,B,3,4\n",
    "id,diagnosis,area_mean,remark\n"
    ' 7 ," M",1e3,"a ""quoted"", text"\n'
    '+8,NA,NaN,""\n'
    '"9",B," .5 "\n'
    "10,B,5.\n"
    "9223372036854775808,B,1\n"
    "1.0,B,1\n"
    "11,B,1e999\n"
    "12,B,Infinity\n"
    "13,B,1d\n"
    "14,B,\t2\n"
    "15,B,\N{ARABIC-INDIC DIGIT THREE}\n"
    "16,B, \n"
    '17,B,"1,5"\n'
    '18,B,1,stray"quote\n'
    '19,B,1,"closed"late\n'
    '20,B,1,"unclosed\n'
    "21,B,1,too,many\n"
    "22,B,1,carriage\rreturn\n"
    " \n"
    ",\n"
    '23,M,2,"' + 'long ""text"", ' * 20_000 + '"\n',
    "id,area_mean\n" + "".join(f"{i},{i % 7}\n" for i in range(1203)),
]

REMARKS = [
    "",
    "NA",
    " outer spaces ",
    '"',
    '""',
    '"starts, and ends"',
    "back\\slash\\",
    '\\"',
    "line\nfeed, carriage\rreturn and\r\nboth\n",
    "\r",
    "only\rreturn",
    "#hash",
    "nul\0character",
    "\N{BYTE ORDER MARK}mark \N{MICROSCOPE}",
    "\ttab\t",
]


def _make_measurement_row(value, **overrides):
    return dict.fromkeys(MEASUREMENTS, value) | overrides


def _edge_case_samples():
    return [
        _make_measurement_row(None, id=-1, diagnosis="M"),
        _make_measurement_row(NAN, id=-2, site=""),
        _make_measurement_row(
            1.0, id=-3, diagnosis="B", area_se=-INF, site="only-faulty"
        ),
        _make_measurement_row(-0.0, id=-(2**63), diagnosis="M", site="zero"),
        _make_measurement_row(0.0, id=2**63 - 1, diagnosis="B", site="zero"),
        _make_measurement_row(
            1.25e-7, id=0, diagnosis="B", site="one-row", area_mean=1.2345678e7
        ),
        _make_measurement_row(5e-324, id=-4, diagnosis="1", site="lab-01"),
        *(
            _make_measurement_row(
                0.1, id=-100 - n, diagnosis="MB"[n % 3 > 0], site="copies"
            )
            for n in range(40)
        ),
    ]


def _messages():
    def make_message(message_id, sample_id, reported_at, value):
        timestamps = {"reported_at": reported_at, "received_at": END_OF_DAY_TIMESTAMP}
        return _make_measurement_row(
            value, message_id=message_id, id=sample_id, diagnosis="M", **timestamps
        )

    return [
        *[make_message(-1, None, None, 0.1)] * 4,
        make_message(-2, -1, None, NAN),
        make_message(-3, -50, END_OF_DAY_TIMESTAMP, None),
        make_message(-4, -50, END_OF_DAY_TIMESTAMP, 2.0),
        *[make_message(-6, -51, PRE_EPOCH_TIMESTAMP, 0.3)] * 3,
        make_message(-5, -51, None, 3.0),
        make_message(-7, -200, PRE_EPOCH_TIMESTAMP, 0.3),
    ]


def _edge_case_outputs():
    def make_output(run_id, label, probabilities, fold=0):
        values = {"run_id": run_id, "id": -1, "fold": fold, "label": label}
        return values | {
            "probabilities": probabilities,
            "scored_at": END_OF_DAY_TIMESTAMP,
        }

    invalid_probabilities = (None, [], [0.5, None], [NAN], [1.5], [0.2, -1.0], [INF])
    return [
        *(make_output(-1, 1, probabilities) for probabilities in invalid_probabilities),
        *(make_output(-2, label, [0.5], fold=None) for label in (0, 1, 1, 2, None)),
        *(make_output(-3, 0, [0.1, 0.2, score], fold=7) for score in (0.0, 1.0, 1.0)),
        *(make_output(-4, n % 2, [0.5 + n * 1e-15], fold=n % 5) for n in range(25)),
    ]


def _edge_case_triples():
    resource_triples = [
        ("x:Self", "rdfs:subClassOf", "x:Self"),
        ("x:Self", "rdfs:subClassOf", f"{CORE_NAMESPACE}Diagnosis"),
        ("x:Self", "rdfs:subClassOf", "owl:Thing"),
        ("plain", "rdf:type", "x:Self"),
        ("ends/with#", "rdf:type", f"{CORE_NAMESPACE}Patient"),
        ("ends/with#", f"{CORE_NAMESPACE}hasDiagnosis", "plain"),
        ("x:both", "rdf:type", "owl:ObjectProperty"),
        ("x:both", "rdf:type", "owl:DatatypeProperty"),
        ("x:both", "rdfs:range", "xsd:integer"),
        ("x:both", "rdfs:range", "xsd:decimal"),
        ("x:both", "rdfs:subPropertyOf", "x:loop"),
        ("x:loop", "rdfs:subPropertyOf", "x:both"),
        ("plain", "x:both", "a#b/c"),
        ("plain", f"{CORE_NAMESPACE}area_mean", "12"),
    ]
    literal_triples = [
        ("x:Self", "rdfs:subClassOf", "x:NotAClass"),
        ("x:text", "rdf:type", "owl:Class"),
        ("x:both", "rdfs:domain", "x:NotAClass"),
        *(("plain", f"{CORE_NAMESPACE}diagnosis", code) for code in ("B", "M", "")),
        *(("plain", "x:both", text) for text in ("1", "1.5", "one")),
        ("plain", "x:loop", "1"),
        *(
            ("ends/with#", f"{CORE_NAMESPACE}id", text)
            for text in ("-001", " -1 ", "1.0", "0")
        ),
        *(
            ("ends/with#", f"{CORE_NAMESPACE}area_mean", text)
            for text in ("12", "012", "1.2e1", "", "NaN")
        ),
        *(
            ("ends/with#", f"{CORE_NAMESPACE}area_se", text)
            for text in ("0", "-0.0", "NaN")
        ),
        *(("ends/with#", f"{CORE_NAMESPACE}radius_se", text) for text in ("1", "2")),
    ]
    rows = [(*triple, None, False) for triple in resource_triples] + [
        (*triple, None, True) for triple in literal_triples
    ]
    return [dict(zip(TRIPLE_COLUMNS, row)) for row in rows * 2]


def write_edge_case_tables(source_dir, target_dir):
    """Copy the sample tables to ``target_dir`` with the edge-case rows appended."""
    remark_rows = [
        {"id": -200 - n, "remark": text, "site": text} for n, text in enumerate(REMARKS)
    ]
    file_rows = [
        {
            "file_id": -1 - n,
            "file_name": "a.csv",
            "arrived_at": END_OF_DAY_TIMESTAMP,
            "content": content,
        }
        for n, content in enumerate(CSV_FILES)
    ]
    rows_by_table = {
        "biopsies": _edge_case_samples() + remark_rows,
        "screenings": _edge_case_samples()
        + [_make_measurement_row(1e6, id=-5, site="no-biopsies")],
        "biopsy_feed": _messages(),
        "biopsy_files": file_rows,
        "centres": [
            _make_measurement_row(v, centre_id=-1 - n)
            for n, v in enumerate([0.1, 0.1, NAN, 1e9])
        ],
        "model_runs": [{"run_id": -4, "family": "new", "grid_position": 0}],
        "model_outputs": _edge_case_outputs(),
        "triples": _edge_case_triples(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, f"{target_dir}/{name}.parquet")
