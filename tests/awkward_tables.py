"""Small lab tables that cover edge cases. All data is synthetic."""

import itertools
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foldmill.operators.metrics import METRICS
from foldmill.sources.lab import SHAPE_MEASURES

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
VARIETIES = ["Alda", "Alda ", "alda", "", "O'Neil \\ ${x}", "Éla", "Ａ", "\U0001f33e"]
START_TIME = datetime(2024, 3, 30, 22)

_MEASUREMENT_FIELDS = [
    ("lot_id", pa.int64()),
    ("measured_at", pa.timestamp("us")),
    ("station", pa.string()),
    ("coat", pa.string()),
    *(
        (name, pa.int64() if name.endswith("area") else pa.float64())
        for name in SHAPE_MEASURES
    ),
    ("moisture", pa.float64()),
    ("crack_count", pa.int32()),
    ("variety", pa.string()),
]
_MODEL_FIELDS = [
    ("representation", pa.string()),
    ("classifier", pa.string()),
    ("fold", pa.int32()),
]
_SETTING_TYPE = pa.struct([("name", pa.string()), ("setting", pa.string())])
SCHEMAS = {
    "specimens": [
        ("specimen_id", pa.int64()),
        *_MEASUREMENT_FIELDS,
        ("note", pa.string()),
    ],
    "intake_readings": [
        ("reading_id", pa.int64()),
        ("specimen_id", pa.int64()),
        ("uploaded_at", pa.timestamp("us")),
        *_MEASUREMENT_FIELDS,
    ],
    "studies": [
        ("study_id", pa.int64()),
        ("title", pa.string()),
        ("n_classes", pa.int32()),
        ("class_names", pa.list_(pa.string())),
    ],
    "heldout_predictions": [
        ("study_id", pa.int64()),
        *_MODEL_FIELDS,
        ("row_id", pa.int64()),
        ("label", pa.int32()),
        ("prediction", pa.int32()),
        ("probability", pa.list_(pa.float64())),
        ("logged_at", pa.timestamp("us")),
    ],
    "fold_scores": [
        ("run_id", pa.int64()),
        *_MODEL_FIELDS,
        ("attempt", pa.int32()),
        *((name, pa.float64()) for name in METRICS),
        ("best_params", pa.list_(_SETTING_TYPE)),
        ("logged_at", pa.timestamp("us")),
    ],
    "embeddings": [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ],
}


def _generate_measurement(rng, varieties):
    variety = rng.choice(varieties)
    class_offset = VARIETIES.index(variety) if variety in VARIETIES else 0
    row = {
        name: rng.gauss(10 + 3 * (class_offset * (i + 2) % 7), 1)
        for i, name in enumerate(SHAPE_MEASURES)
    }
    for name in row:
        if rng.random() < 0.06:
            row[name] = rng.choice([None, nan, inf, -inf, 0.0, -0.0, 500.0, -500.0])
    row["area"] = rng.choice(
        [None, 10**12, *[rng.randint(90, 110) + 10 * class_offset] * 20]
    )
    return row | {
        "convex_area": row["area"],
        "extent": 0.1,
        "roundness": rng.choice([None, nan]),
        "compactness": rng.choice([5.0] * 12 + [100.0]),
        "lot_id": rng.choice([1, 1, 1, 2, 3, None, rng.randint(4, 60)]),
        "measured_at": START_TIME + timedelta(hours=rng.randint(0, 40)),
        "station": rng.choice(["a", "A", "lab 2.ö", "`b`", None]),
        "coat": rng.choice(["", "matte", "Matte", None]),
        "moisture": rng.choice([None, nan, -999.0, 11.25, 12.0]),
        "crack_count": rng.choice([0] * 9 + [7, None]),
        "variety": variety,
    }


def _generate_specimens(rng):
    rows = [
        _generate_measurement(rng, [*VARIETIES[:7], "Alda", "Alda", None])
        for _ in range(240)
    ]
    rows[0]["variety"] = VARIETIES[7]
    rows[1] |= dict.fromkeys(SHAPE_MEASURES) | {"variety": "Alda"}
    for row in rows[::9]:
        row["measured_at"] = None
    notes = [None, "", 'two\nlines, "quoted"', "x" * 20_000]
    return [
        row | {"specimen_id": 7 * i - 100, "note": rng.choice(notes)}
        for i, row in enumerate(rows)
    ]


def _generate_readings(rng):
    rows = [
        _generate_measurement(rng, [*VARIETIES[:6], "Unseen", None, None])
        | {
            "reading_id": reading_id,
            "specimen_id": 7 * rng.randint(200, 280) - 100,
            "uploaded_at": START_TIME,
        }
        for reading_id in range(150)
    ]
    rows[0] |= dict.fromkeys(SHAPE_MEASURES)
    return rows + rng.choices(rows, k=30)


def _generate_studies():
    class_names = {
        1: ["x", None, "z"],
        2: ["no", "yes"],
        3: None,
        4: ["stale"],
        5: ["only"],
        6: ["never", "used"],
    }
    class_counts = {1: 3, 2: 2, 3: 4, 4: 2, 5: 1, 6: 2}
    return [
        {
            "study_id": study_id,
            "n_classes": class_counts[study_id],
            "class_names": class_names[study_id],
        }
        for study_id in class_counts
    ]


def _generate_predictions(rng):
    rows = []
    models = [("Raw", "Naive Bayes"), ("raw", "Naive Bayes"), ("PCA", "")]
    for (study_id, n_classes), (representation, classifier) in itertools.product(
        {1: 3, 2: 2, 3: 4, 4: 2, 5: 1, 99: 3}.items(), models
    ):
        for row_id in range(rng.choice([2, 30, 60])):
            valid_probs = [
                rng.choice([0.0, -0.0, 0.5, 1.0, 1e-300, rng.random(), rng.random()])
                for _ in range(n_classes)
            ]
            invalid_probs = [
                None,
                [],
                valid_probs[:1],
                [*valid_probs, 0.1],
                [*valid_probs, nan],
            ]
            invalid_probs += [
                [invalid_value, *valid_probs[1:]]
                for invalid_value in (None, nan, -1.0, 2.0)
            ]
            rows.append(
                {
                    "study_id": study_id,
                    "representation": representation,
                    "classifier": classifier,
                    "fold": rng.choice([1, 2, 5]),
                    "row_id": row_id,
                    "label": rng.choice(
                        [*range(min(n_classes, 3))] * 6 + [None, -1, n_classes]
                    ),
                    "prediction": rng.choice([*range(n_classes)] * 6 + [None, -1, 9]),
                    "probability": (
                        rng.choice(invalid_probs)
                        if rng.random() < 0.3 or study_id == 4
                        else valid_probs
                    ),
                    "logged_at": START_TIME + timedelta(minutes=rng.randint(0, 9000)),
                }
            )
    return rows + rng.choices(rows, k=60)


def _generate_fold_scores(rng):
    rows = []
    params = [{"name": "c", "setting": value} for value in ("1", "1.0", None)] + [
        None,
        {"name": None, "setting": "x"},
    ]
    classifiers = ["Naive Bayes", "Decision Tree", "", ' odd, "quoted"\nname ']
    for run_id, representation, classifier, fold in itertools.product(
        range(8), ["Raw", "PCA", "LDA", "ICA"], classifiers, [1, 2, 3]
    ):
        allow_retries = run_id < 3 or representation == "ICA"
        for attempt in rng.choice(
            [[], [1], [1], [2], *([[1, 2], [1, 3, 4]] if allow_retries else [])]
        ):
            scores = [0.5] if run_id == 7 else [0.0, 0.5, 0.5, 0.75, 1.0, rng.random()]
            rows.append(
                {
                    "run_id": run_id,
                    "representation": representation,
                    "classifier": classifier,
                    "fold": fold,
                    "attempt": attempt,
                    **{
                        name: rng.choice(
                            [None, nan, 1.5, -0.1] if rng.random() < 0.06 else scores
                        )
                        for name in METRICS
                    },
                    "best_params": rng.choice(
                        [None, [], rng.choices(params, k=4), rng.choices(params, k=2)]
                    ),
                    "logged_at": START_TIME,
                }
            )
    return rows + rng.choices(rows, k=40)


def _generate_embeddings(rng):
    rows = []
    for i in range(200):
        label = rng.choice([-5, 0, 7, 1000, None])
        vector = [
            rng.gauss((label or 0) % (2 + dim % 5), 1 + dim) for dim in range(63)
        ] + [2.5]
        invalid_vectors = [
            None,
            [],
            vector[1:],
            [*vector, 1.0],
            [None, *vector[1:]],
            [nan, *vector[1:]],
            [inf, *vector[1:]],
        ]
        rows.append(
            {
                "vec_id": i,
                "label": label,
                "embedding": invalid_vectors[i] if i < len(invalid_vectors) else vector,
            }
        )
    return rows


def write_table(data_dir: Path, name: str, rows: list[dict], n_files: int = 3) -> None:
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(n_files):
        table = pa.Table.from_pylist(rows[part::n_files], pa.schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")


def generate_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {
        "specimens": _generate_specimens(rng),
        "intake_readings": _generate_readings(rng),
        "studies": _generate_studies(),
        "heldout_predictions": _generate_predictions(rng),
        "fold_scores": _generate_fold_scores(rng),
        "embeddings": _generate_embeddings(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_edge_case_tables(data_dir: Path) -> str:
    for name, rows in generate_edge_case_rows().items():
        write_table(data_dir, name, rows)
    return str(data_dir)
