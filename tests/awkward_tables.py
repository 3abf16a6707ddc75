"""Small test tables covering edge cases. All data is synthetic, including the corrupted text."""

import math
import random
from datetime import datetime, timedelta

from hazeline.schema import POLLUTANT_COLUMNS, NUMERIC_COLUMNS

# The last two sort differently by code point than by UTF-16 code unit.
CITIES = [
    "Hot",
    "hot",
    "Hot ",
    "Ärby",
    'Quote "Q", Jn.',
    "",
    None,
    "～ town",
    "\U0001f332 wood",
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2020-03",
    "2020-1-5",
    " 2020-01-05",
    "2020-01-05\n",
    "2020-01-05T10:00:00",
    "2020-01-05 24:00:00",
    "2020-01-05 10:00:60",
    "2020-01-05 10:00:00.5",
    "0000-01-01",
    "today",
    "٢٠٢٠-٠١-٠٥",
]
FORM_FIELDS = [
    None,
    "",
    " ",
    "nan",
    " -NaN\t",
    "0",
    "-0",
    "+7",
    ".5",
    "12.",
    "007.5",
    "1.2E+02",
    "\x0b3\x0c",
    "1e999",
    "inf",
    "1d",
    "1_0",
    "12,5",
    "0x1A",
    "٣",
    " 5",
    "5\n\n",
    "1e",
    ".",
    "9" * 400,
    "x" * 20_000,
]
CSV_FILES = [
    b"",
    b"\r\n\n",
    b"City,Date,PM2.5",
    b"\n\r\nCity,Date,PM2.5,AQI\r\nM\xfcnde,2020-01-01,1.5,40\r\n\r\nM\xfcnde,2020-01-02\r\nNA,NULL,#N/A,-1.#IND",
    b'"AQI","City","Site.Note"\n"1e2","a ""q"", b","x,y"\n"","""",""\n+7,plain,\n,,\n',
    b"City,PM2.5,PM2_5\nA,1,2\n",
    b"City,AQI\nA,1\nA,2,\n",
    b"City,AQI\nA,1\nA, 2\n",
    b"City,AQI\nA,inf\n",
    b"City,AQI\nA,1\nCity,AQI\n",
    b"City,Date\nCity,Date\n A ,x\n \n",
    b"city,aqi,No,Count\nA,junk,1234567890123456789,-12\n",
    b"City,AQI\nM\xc3\xbcnde,5\nM\xc3\xbcnde,5\n",
    b"City,AQI\nM\xc3\xbcnde,5\nM\xc3\xbcnde,5\n",
    b"City,,AQI\nback\\slash\x85,,3\n",
    b"\xef\xbb\xbfCity,AQI\nA,1\n",
    b"\xef\xbb\xbfAQI,City\njunk,B",
    b"\xef\xbb\xbf\nAQI\n1\n",
]
DOCUMENTS = [
    '{"_id":"a1","City":"M\\u00e5l \\"NaN\\"","PM2_5":NaN,"PM10":7,"NO":1.5e2,"NO2":"12.5","AQI":null,"Zz":null,"a":1}',
    ' { "City" : "NaN" , "Date" : 20200101 , "CO" : -0.1234567890123456789 , "SO2" : true , "\\u00e9.k" : "x" } ',
    '{"_id":5,"city":"lower","O3":123456789012345678,"City":"ends in \\\\","NH3":NaN,"Xylene":NaN,"a":"1"}',
    "{}",
    "{}",
    "",
    "null",
    "[1]",
    '[{"City":"in a list"}]',
    '{"City":"cut',
    '{"City":"A"} trailing',
    '{"City":"A"}{"City":"B"}',
    '{"City":"A"},{"City":"B"}',
    "{'City':'single quotes'}",
]


def _make_record(rng: random.Random) -> dict:
    """Generate a record. About a third share a hot key: one city and a timestamp in New York's daylight saving gap."""
    is_hot_key = rng.random() < 1 / 3
    timestamp = datetime(2019, 11, 1) + timedelta(
        days=rng.randrange(150), hours=rng.choice([0, 0, 5])
    )
    date_text = (
        rng.choice(BAD_DATES)
        if rng.random() < 0.15
        else str(timestamp).removesuffix(" 00:00:00")
    )
    measurements = {
        name: rng.choice([None, math.nan, 0.0, *[round(rng.uniform(-3, 450), 2)] * 4])
        for name in NUMERIC_COLUMNS
    }
    city = "Hot" if is_hot_key else rng.choice(CITIES)
    return measurements | {
        "city": city,
        "date_text": "2020-03-08 02:30:00" if is_hot_key else date_text,
        "aqi_bucket": rng.choice([None, None, None, "Good", "good ", "Severe"]),
        "xylene": rng.choice([None, math.nan]),
        "toluene": rng.choice([None, 0.1]),
        "benzene": measurements["benzene"] if city == "hot" else None,
        "o3": measurements["o3"] if rng.random() < 0.05 else None,
    }


def _make_sample(rng: random.Random, sample_id: int) -> dict:
    features = {name: float(rng.randrange(100)) for name in POLLUTANT_COLUMNS}
    label = features["pm2_5"] * 3 + rng.gauss(0, 5)
    return features | {
        "sample_id": sample_id,
        "nox": features["no2"] * 2,
        "xylene": 0.1,
        "aqi": label,
    }


def _make_tree(rng: random.Random, tree_id: int) -> dict:
    return {
        "tree_id": tree_id,
        "features": rng.choices(POLLUTANT_COLUMNS[:-1], k=8),
        "borders": [float(rng.randrange(100)) for _ in range(8)],
        "leaves": [rng.randrange(-200, 1200) / 8 for _ in range(256)],
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    fields = {
        name: rng.choice(FORM_FIELDS) if rng.random() < 0.1 else str(rng.randrange(100))
        for name in POLLUTANT_COLUMNS
    }
    received_at = datetime(2024, 3, 10, 1) + timedelta(minutes=2 * request_id)
    return fields | {
        "request_id": request_id,
        "received_at": received_at,
        "nh3": "",
        "remark": "ignored",
    }


def _make_prediction_log(rng: random.Random) -> list[dict]:
    values = [None, math.nan, 50.0, 50.004, 87.125, -0.001, 2.675, 400.0, 1e7 + 0.5]
    rows = [
        (1, rng.choice(["train", "test", "Test", None]), *rng.choices(values, k=2))
        for _ in range(120)
    ]
    rows += (
        [(2, "test", 0.1, 0.1)] * 7
        + [(3, "test", 0.1, 0.3)] * 7
        + [(4, "test", 5.0, 6.0), (5, "test", 1.0, None)]
    )
    columns = ("run_id", "split_name", "actual", "predicted")
    return [
        dict(
            zip(columns, row),
            entry_id=entry_id,
            logged_at=datetime(2024, 1, 1, 23) + timedelta(minutes=entry_id),
        )
        for entry_id, row in enumerate(rows)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    readings = [
        _make_record(rng) | {"reading_id": reading_id}
        for reading_id in rng.sample(range(-500, 500), 400)
    ]
    readings.append({"reading_id": 2**62, "city": "Alone", "date_text": "0001-01-01"})
    readings.append({"reading_id": 901, "city": "Undated"})
    late_readings = [
        _make_record(rng)
        | {"update_id": update_id, "delivered_at": datetime(2024, 1, rng.randint(1, 3))}
        for update_id in range(-20, 60)
    ]
    late_readings = [
        row | {"city": "Unseen"} if row["city"] == "Ärby" else row
        for row in late_readings
    ]
    requests = [_make_request(rng, request_id) for request_id in range(120)]
    return {
        "readings": readings,
        "late_readings": late_readings + late_readings[:10],
        "csv_files": [
            {
                "file_id": file_id,
                "file_name": "same.csv",
                "landed_at": datetime(2024, 1, 1),
                "file_bytes": content,
            }
            for file_id, content in enumerate(CSV_FILES, -4)
        ],
        "collection_dump": [
            {"line_id": line_id, "json_text": text}
            for line_id, text in enumerate(DOCUMENTS)
        ],
        "train_split": [
            _make_sample(rng, sample_id) for sample_id in rng.sample(range(1000), 200)
        ],
        "test_split": [_make_sample(rng, sample_id) for sample_id in range(40)],
        "form_requests": requests + requests[:1] * 60,
        "deployed_trees": [_make_tree(rng, tree_id) for tree_id in (30, -1, 7, 8)],
        "prediction_log": _make_prediction_log(rng),
    }
