"""Edge-case input tables. All records and corrupt files are synthetic test data."""

import io
import math
import random
import struct
import warnings
import zipfile
from datetime import datetime, timedelta

import numpy as np

from tests.support import write_table

NAN, INF = math.nan, math.inf

HEART_HEADER = (
    ",Age,Sex,ChestPain,RestBP,Chol,Fbs,RestECG,MaxHR,ExAng,Oldpeak,Slope,Ca,Thal,AHD"
)
CREDIT_HEADER = "ID,Income,Limit,Rating,Cards,Age,Education,Gender,Student,Married,Ethnicity,Balance"


def day(number):
    return datetime(2025, 1, 1) + timedelta(days=number)


def make_bitmap(image, top_down=False, bits=8, compression=0):
    """Encode a greyscale image as a BMP. ``bits`` and ``compression`` only affect the header."""
    height, width = image.shape
    pixel_data = np.pad(
        image if top_down else image[::-1], ((0, 0), (0, -width % 4))
    ).tobytes()
    palette = bytes(value for grey in range(256) for value in (grey, grey, grey, 0))
    offset = 14 + 40 + len(palette)
    signed_height = -height if top_down else height
    info_header = struct.pack(
        "<IiiHHI20x", 40, width, signed_height, 1, bits, compression
    )
    return (
        struct.pack("<2sI4xI", b"BM", offset + len(pixel_data), offset)
        + info_header
        + palette
        + pixel_data
    )


def make_sheet(*boxes, seed=None):
    """Create a white image with (top, bottom, left, right) boxes in black, or noise if seeded."""
    image = np.full((400, 400), 255, np.uint8)
    for top, bottom, left, right in boxes:
        noise = np.random.default_rng(seed).choice(
            [0, 128, 254, 255], (bottom - top, right - left)
        )
        image[top:bottom, left:right] = 0 if seed is None else noise
    return image


def make_archive(*members, method=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) members, allowing duplicate names."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w", method) as writer:
        warnings.simplefilter("ignore")
        for name, data in members:
            writer.writestr(name, data)
    return buffer.getvalue()


def _make_patient(draw):
    has_disease = draw.random() < 0.45
    return {
        "age": int(draw.gauss(50 + 8 * has_disease, 8)),
        "sex": draw.randint(0, 1),
        "chest_pain": draw.choice(
            ["typical", "typical ", "silent", "silent" if has_disease else "übel"]
        ),
        "rest_bp": draw.randint(100, 180),
        "chol": draw.randint(150, 350),
        "fbs": draw.randint(0, 1),
        "rest_ecg": draw.choice([0, 2, 10]),
        "max_hr": int(draw.gauss(160 - 20 * has_disease, 20)),
        "ex_ang": int(draw.random() < 0.2 + 0.4 * has_disease),
        "oldpeak": round(draw.random() * (1 + has_disease), 1),
        "slope": draw.randint(1, 3),
        "ca": draw.choice(
            ["0", "1", "2", "2.0", " 1", "-0", "+2", "1e0", "0.50", ".5"]
        ),
        "thal": draw.choice(["normal", "Normal", "fixed", "a.b `c`"]),
        "ahd": "Yes" if has_disease else "No",
    }


def _make_account(draw):
    limit = draw.randint(900, 12000)
    income = draw.uniform(10, 180)
    is_student = draw.random() < 0.3
    balance = 0.25 * limit - 6 * income + 400 * is_student + draw.gauss(0, 60)
    return {
        "income": round(income, 3),
        "credit_limit": limit,
        "rating": limit // 15 + draw.randint(0, 120),
        "cards": draw.randint(1, 6),
        "age": draw.randint(20, 90),
        "education": 12,
        "gender": draw.choice([" Male", "Female"]),
        "student": "Yes" if is_student else "No",
        "married": draw.choice(["No", "Yes"]),
        "ethnicity": draw.choice(["African", "Asian", "Caucasian"]),
        "balance": float(max(round(balance), 0)),
    }


def _assign_ids(rows, id_column):
    """Add sparse IDs in random order, including negative values and values beyond 32 bits."""
    ids = random.Random(id_column).sample(range(-50, 10 * len(rows) + 50), len(rows))
    return [
        {id_column: base_id * 3_000_000_019} | row for base_id, row in zip(ids, rows)
    ]


def _make_rows_with_nulls(row_factory, draw):
    return [row_factory(draw) | {column: None} for column in row_factory(draw)]


def _make_patients(draw):
    rows = [_make_patient(draw) for _ in range(240)]
    rows += [rows[0] | {"ahd": draw.choice(["No", "Yes"])} for _ in range(120)]
    invalid_numbers = [
        "",
        "?",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1e999",
        "1 2",
        "٣",
        "1\n",
    ]
    rows += [_make_patient(draw) | {"ca": text} for text in invalid_numbers]
    rows += [
        _make_patient(draw) | {"oldpeak": value} for value in (NAN, INF, -INF, -0.0)
    ]
    rows += [
        _make_patient(draw) | {"ahd": text} for text in ("yes", "Yes ", "Pending", "")
    ]
    return _assign_ids(rows + _make_rows_with_nulls(_make_patient, draw), "patient_id")


def _make_intake_requests(draw):
    def make_request(draw):
        code_columns = ("sex", "fbs", "rest_ecg", "ex_ang", "slope")
        row = _make_patient(draw)
        formatted_codes = {
            column: draw.choice(["{}", "{}.0", " {}", "?"]).format(row[column])
            for column in code_columns
        }
        case_id = draw.choice([7, 7, draw.randint(10, 40), draw.randint(10, 40), None])
        received_at = draw.choice([None, *map(day, range(4))])
        return row | formatted_codes | {"case_id": case_id, "received_at": received_at}

    rows = [make_request(draw) for _ in range(80)] + _make_rows_with_nulls(
        make_request, draw
    )
    rows += [make_request(draw) | {"oldpeak": value} for value in (NAN, INF, -INF, 1e6)]
    rows += [make_request(draw) | {"thal": "unseen" * 200, "chol": 2**31 - 1}]
    rows = _assign_ids(rows, "request_id")
    return rows + rows[::7] + rows[:1] * 40


def _make_accounts(draw):
    rows = [_make_account(draw) for _ in range(400)]
    rows += rows[:1] * 200 + _make_rows_with_nulls(_make_account, draw)
    rows += [
        _make_account(draw) | {column: x}
        for column in ("income", "balance")
        for x in (NAN, INF, -INF)
    ]
    return _assign_ids(rows, "account_id")


def _make_applicants(draw):
    flag_names = [
        "gender_Female",
        "student_Yes",
        "student_yes",
        "ethnicity_Asian",
        "pet_Cat",
        None,
    ]

    def make_application(draw):
        flag_options = [
            {"name": name, "value": value}
            for name in flag_names
            for value in (0, 1, 1, 3, None)
        ]
        flags = draw.choices([*flag_options, None, None], k=draw.randint(0, 6))
        return _make_account(draw) | {
            "submitted_at": day(draw.randint(0, 30)),
            "flags": flags,
        }

    rows = [make_application(draw) for _ in range(60)] + _make_rows_with_nulls(
        make_application, draw
    )
    rows += [make_application(draw) | {"income": value} for value in (NAN, INF, 1e4)]
    rows = _assign_ids(rows, "application_id")
    return rows + rows[::5] + rows[:1] * 30


def _to_csv_lines(rows):
    return [",".join(map(str, row.values())) for row in rows]


def _make_exports(draw):
    heart_lines = _to_csv_lines(
        _assign_ids([_make_patient(draw) for _ in range(1200)], "patient_id")
    )
    credit_lines = _to_csv_lines(
        _assign_ids([_make_account(draw) for _ in range(400)], "account_id")
    )
    valid_fields = "63,1,typical,145,233,1,2,150,0,2.3,3,0,fixed,No"
    edge_case_lines = [
        '"11","63",1,"a ""b"", c",145,233,1,2,150,0,"1e-1",3,"NA",,"No"',
        f"12,{valid_fields}",
        "",
        f"12,{valid_fields.replace('63', '64')}",
        HEART_HEADER,
        f"13,{valid_fields},extra",
        "14,63",
        f"NA,{valid_fields}",
        f"{2**63},{valid_fields}",
        *(
            f"15,{valid_fields.replace('63', age)}"
            for age in ("6O", "63.0", "3000000000", '"6,3"')
        ),
        *(
            f"16,{valid_fields.replace('2.3', oldpeak)}"
            for oldpeak in ("inf", "2.3d", "1e999")
        ),
    ]
    files = [
        ("heart", 1, "\n".join([HEART_HEADER, *heart_lines])),
        ("heart", 2, "\ufeff" + "\r\n".join([HEART_HEADER, *edge_case_lines]) + "\r\n"),
        ("heart", 2, f"\n{HEART_HEADER}\n12,{valid_fields.replace('63', '65')}"),
        ("heart", 0, f"{HEART_HEADER}\n12,{valid_fields.replace('63', '66')}\n"),
        ("heart", 3, 'AHD,Note,"",Age\nYes,"x, y",17,50\nnull, ,18,N/A\n'),
        ("heart", 3, "Age,AHD\n50,Yes\n"),
        *(
            ("heart", 4, content)
            for content in (None, "", "\ufeff", "\n\n", HEART_HEADER)
        ),
        *[("credit", 1, "\n".join([CREDIT_HEADER, *credit_lines]))] * 2,
        ("credit", 2, f"{CREDIT_HEADER}\n5,1.5,1,1,1,1,1, Male,No,No,Asian,NaN\n6,x,1"),
        ("other", 2, f"a,b,c,d,e\n 1 ,1.,+.5e3,{2**63},1\n-2,2,NA,1,\n"),
    ]
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "exported_at": day(day_offset),
            "content": content,
        }
        for file_id, (dataset, day_offset, content) in enumerate(files)
    ]


def _make_sheets():
    text_image = make_sheet((150, 190, 10, 390), (360, 395, 3, 400), seed=1)
    images = {
        "full": text_image,
        "copy.of.full": text_image,
        "low ünï": make_sheet((170, 185, 40, 300), seed=2),
        "": make_sheet((100, 140, 0, 400), (300, 340, 0, 400), seed=3),
        "blank": make_sheet(),
        "black": make_sheet((0, 400, 0, 400)),
        "framed": np.minimum(
            text_image, make_sheet((0, 1, 0, 400), (0, 400, 0, 1), (0, 400, 399, 400))
        ),
        "on the border": make_sheet(
            (0, 30, 5, 60), (170, 200, 350, 400), (200, 210, 0, 90), seed=4
        ),
        "equal boxes": make_sheet((50, 90, 20, 380), (250, 290, 20, 380)),
        "narrow": make_sheet((10, 20, 200, 210), (380, 391, 384, 391)),
        "trimmed away": make_sheet((10, 20, 300, 310)),
        "faint": make_sheet((190, 191, 10, 29), (390, 391, 10, 30)),
        "small": text_image[150:157, 10:23],
    }
    files = {name: make_bitmap(image) for name, image in images.items()}
    files |= {
        "top down": make_bitmap(np.roll(text_image, 5, axis=1), top_down=True),
        "small top down": make_bitmap(text_image[150:151, 10:15], top_down=True),
        "colour": make_bitmap(text_image, bits=24),
        "packed": make_bitmap(text_image, compression=1),
        "no rows": make_bitmap(text_image[:0]),
        "cut": make_bitmap(text_image)[:-1],
        "header only": make_bitmap(text_image)[:30],
        "text": b"BM is how this note starts, and it goes on for longer than a header does.",
        "empty": b"",
    }
    unmatched_paths = [
        "pangrams/a.BMP",
        "pangrams/sub/a.bmp",
        "other/a.bmp",
        "pangrams/a.bmp ",
        "a.bmp",
    ]
    pangram_files = {f"pangrams/{name}.bmp": content for name, content in files.items()}
    return pangram_files | dict.fromkeys(unmatched_paths, make_bitmap(text_image))


def _make_archives():
    uncompressed_zip = make_archive(
        ("pangrams/lost.bmp", b"sound"), ("b", b"checked"), method=zipfile.ZIP_STORED
    )
    bulk_members = [
        (f"många/{index % 150}", f"<{index}>".encode()) for index in range(200)
    ]
    uploads = [
        (1, make_archive(("pangrams/", b""), *_make_sheets().items())),
        (
            3,
            make_archive(
                ("twice", b"first"),
                ("twice", b"second"),
                ("../up", b""),
                ("/abs", b"x"),
            ),
        ),
        (
            2,
            make_archive(
                ("twice", b"older upload"),
                ("tied", b"lower archive"),
                ("Tied", b"other"),
            ),
        ),
        (2, make_archive(("tied", b"higher archive"))),
        (4, uncompressed_zip.replace(b"checked", b"changed")),
        (4, uncompressed_zip[:-10]),
        *((4, content) for content in (None, b"", make_archive())),
        (5, b"a prefix, as in a self-extracting file" + make_archive(*bulk_members)),
        (
            6,
            make_archive(*bulk_members, method=zipfile.ZIP_STORED).replace(
                b"<170>", b"<071>"
            ),
        ),
    ]
    return [
        {"archive_id": archive_id, "uploaded_at": day(day_offset), "content": content}
        for archive_id, (day_offset, content) in enumerate(uploads)
    ]


def _make_crops(draw):
    def make_pixels(ink_count):
        values = [draw.choice([0, 127, 128, 254]) for _ in range(ink_count)] + [255] * (
            1024 - ink_count
        )
        return bytes(draw.sample(values, 1024))

    crops_per_font = {1: 130, 2: 50, 3: 7, 4: 6, 5: 1, 6: 3, 99: 2, None: 3}
    rows = [
        {"font_id": font_id, "pixels": make_pixels(200)}
        for font_id, n in crops_per_font.items()
        for _ in range(n)
    ]
    rows += [rows[0]] * 40 + [rows[0] | {"font_id": 6}]
    rows += [
        {"font_id": 7, "pixels": make_pixels(ink_count)}
        for ink_count in (0, 19, 20, 1024)
    ]
    rows += [
        {"font_id": 8, "pixels": invalid_pixels}
        for invalid_pixels in (None, b"", bytes(1023), bytes(1025))
    ]
    return _assign_ids(rows, "crop_id")


def _make_risk_scores(draw, patients):
    positives = [row for row in patients if row["ahd"] == "Yes"]

    def make_score(model_id, patient, probability):
        return {
            "model_id": model_id,
            "patient_id": patient["patient_id"],
            "scored_at": day(draw.randint(0, 90)),
            "probability": probability,
        }

    rows = [make_score(1, draw.choice(patients), draw.random()) for _ in range(300)]
    rows += [
        make_score(2, positives[0] if n % 2 else draw.choice(patients), n % 9 / 8)
        for n in range(300)
    ]
    rows += [
        make_score(model_id, patient, 0.5)
        for model_id in (3, 4)
        for patient in patients[:20]
    ]
    rows += [make_score(5, patient, draw.random()) for patient in positives[:10]]
    rows += [
        make_score(6, positives[0], value) for value in (None, NAN, INF, -0.1, 1.1)
    ]
    rows += [make_score(2, positives[1], -0.0)] + [
        make_score(7, {"patient_id": x}, 0.9) for x in (None, 1)
    ]
    rows = _assign_ids(rows, "score_id")
    return rows + rows[::9] + rows[:1] * 200


def _make_vector_rows(draw, num_rows, vector_size, column, decimals):
    rows = []
    for _ in range(num_rows):
        label = draw.randrange(max(vector_size - 1, 1))
        values = [
            round(0.7 * draw.random() + 0.3 * (i == label), decimals)
            for i in range(vector_size)
        ]
        rows.append({"label": label, column: values})
    return rows


def _make_invalid_vectors(column):
    vectors = [None, [], [0.5, None], [NAN, 0.5], [0.5, INF], [0.5, -INF]]
    return [{"label": 0, column: vector} for vector in vectors] + [
        {"label": label, column: [0.2, 0.8]} for label in (None, -1, 2)
    ]


def _make_crop_scores(draw):
    low_variance_rows = [
        row | {"probs": [0.25 + value * 1e-9 for value in row["probs"]]}
        for row in _make_vector_rows(draw, 40, 4, "probs", 6)
    ]
    rows_by_model = {
        1: _make_vector_rows(draw, 200, 24, "probs", 1)
        + _make_vector_rows(draw, 5, 3, "probs", 1),
        2: _make_vector_rows(draw, 60, 8, "probs", 9) + _make_invalid_vectors("probs"),
        3: [{"label": label % 3, "probs": [0.0, -0.0, 0.0]} for label in range(12)],
        4: _make_vector_rows(draw, 3, 1, "probs", 2),
        5: _make_invalid_vectors("probs"),
        6: low_variance_rows,
        7: [
            {"label": label % 2, "probs": [-3.0 * label, 5.0 + label % 3]}
            for label in range(9)
        ],
        8: [{"label": 6, "probs": [-0.0] * 6 + [0.0, 0.5]}],
    }
    rows = [
        {"model_id": model_id} | row
        for model_id, rows in rows_by_model.items()
        for row in rows
    ]
    return _assign_ids(rows, "score_id")


def _make_epoch_logits(draw):
    def make_epoch_rows(run_id, epoch, split, outputs):
        metadata = {"run_id": run_id, "epoch": epoch, "split": split, "sample_id": 1}
        return [metadata | output for output in outputs]

    def make_outputs(margin):
        return [{"label": 0, "logits": [float(margin), 0.0]}]

    rows = make_epoch_rows(1, 1, "val", _make_invalid_vectors("logits"))
    for epoch in range(1, 4):
        for split in ("train", "val", "Val", None):
            rows += (
                make_epoch_rows(
                    1,
                    epoch,
                    split,
                    _make_vector_rows(draw, 20, 15 + epoch, "logits", 1),
                )
                * 2
            )
    margins_by_run = {
        2: [1, 2, 2, 1, 1, 1, 1, 1, 1, 9],
        3: [-1] * 10,
        4: [1, 0, 0, 0, 0, 0, 0, 2, 0],
        5: [3000, -3000, 3e38],
    }
    for run_id, margins in margins_by_run.items():
        for index, margin in enumerate(margins):
            rows += make_epoch_rows(run_id, 2 * index + 1, "val", make_outputs(margin))
    return rows + make_epoch_rows(6, 1, "train", make_outputs(1))


def write_edge_case_tables(output_dir):
    """Write all input tables to ``output_dir`` as Parquet and return the directory."""
    draw = random.Random(7)
    patients = _make_patients(draw)
    file_names = [
        "b.bmp",
        "B.x.bmp",
        "b.bmp",
        "é",
        "é.bmp",
        None,
        "\U0001f600",
        "\uffee",
        ".bmp",
    ]
    files = _make_sheets() | {"pangrams/null.bmp": None}
    tables = {
        "patients": patients,
        "patient_intake": _make_intake_requests(draw),
        "credit_accounts": _make_accounts(draw),
        "credit_applicants": _make_applicants(draw),
        "csv_exports": _make_exports(draw),
        "font_archives": _make_archives(),
        "font_files": [
            {"path": p, "modified_at": day(0), "content": c} for p, c in files.items()
        ],
        "font_catalog": [
            {"font_id": n, "file_name": name} for n, name in enumerate(file_names, 1)
        ],
        "glyph_crops": _make_crops(draw),
        "risk_scores": _make_risk_scores(draw, patients),
        "crop_scores": _make_crop_scores(draw),
        "epoch_logits": _make_epoch_logits(draw),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, draw.sample(rows, len(rows)))
    return output_dir
