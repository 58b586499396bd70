"""Synthetic CSV and SAS input files, including intentionally malformed ones."""

from __future__ import annotations

import math
import struct
from collections.abc import Mapping, Sequence

from pandas.io.sas import sas_constants

INDEX_HEADER = "studyid,pat_enc_csn_id,note_date,note_text,start_date,end_date"

_PAGE_SIZE = 1 << 16
_ENCODING_CODES = {"utf-8": 20, "latin-1": 29}


def make_sas_file(
    columns: Mapping[str, Sequence[float | str | None]],
    encoding: str = "utf-8",
    formats: Mapping[str, str] | None = None,
) -> bytes:
    """Build a minimal uncompressed 32-bit SAS7BDAT file with one metadata page and at most one data page."""
    encoded_columns = []
    for values in columns.values():
        if is_text := any(isinstance(value, str) for value in values):
            width = max(len(value.encode(encoding)) for value in values) + 2
            encoded_columns.append(
                (
                    is_text,
                    width,
                    [value.encode(encoding).ljust(width) for value in values],
                )
            )
        else:
            encoded_columns.append(
                (
                    is_text,
                    8,
                    [
                        struct.pack("<d", math.nan if value is None else value)
                        for value in values
                    ],
                )
            )
    rows = [
        b"".join(row) for row in zip(*(encoded for _, _, encoded in encoded_columns))
    ]

    text_block = bytearray(36)

    def append_text(text: str) -> bytes:
        text_block.extend(text.encode(encoding))
        return struct.pack("<3H", 0, len(text_block) - len(text), len(text))

    name_pointers = b"".join(append_text(name) + bytes(2) for name in columns)
    format_subheaders = [
        b"\xfe\xfb\xff\xff"
        + bytes(30)
        + append_text((formats or {}).get(name, ""))
        + bytes(12)
        for name in columns
    ]
    column_attributes, row_length = b"", 0
    for is_text, width, _ in encoded_columns:
        column_attributes += struct.pack(
            "<IIHBB", row_length, width, 0, 2 if is_text else 1, 0
        )
        row_length += width
    subheaders = [
        (
            b"\xf7" * 4
            + struct.pack(
                "<10I", 0, 0, 0, 0, row_length, len(rows), 0, 0, len(columns), 0
            )
        ).ljust(480, b"\0"),
        b"\xf6" * 4 + struct.pack("<2I", len(columns), 0),
        b"\xfd\xff\xff\xff" + struct.pack("<H", len(text_block)) + text_block[2:],
        b"\xff\xff\xff\xff" + bytes(8) + name_pointers + bytes(8),
        b"\xfc\xff\xff\xff" + bytes(8) + column_attributes + bytes(8),
        *format_subheaders,
    ]
    pointers, offset = b"", 24 + 12 * len(subheaders)
    for subheader in subheaders:
        pointers += struct.pack("<III", offset, len(subheader), 0)
        offset += len(subheader)
    pages = [
        bytes(16)
        + struct.pack("<4H", 0, len(subheaders), len(subheaders), 0)
        + pointers
        + b"".join(subheaders)
    ]
    if rows:
        pages.append(
            bytes(16) + struct.pack("<4H", 256, len(rows), 0, 0) + b"".join(rows)
        )

    header = bytearray(sas_constants.magic.ljust(1024, b"\0"))
    header[37], header[70] = 1, _ENCODING_CODES[encoding]
    header[196:208] = struct.pack("<3I", len(header), _PAGE_SIZE, len(pages))
    return bytes(header) + b"".join(page.ljust(_PAGE_SIZE, b"\0") for page in pages)


def make_edge_case_deliveries() -> list[dict]:
    records = [
        '1,2,2023-02-28,"two\r\nlines, ""quoted"" and depressed\\",1/2/2023,2023-12-31 23:59:59',
        '1.0,2.0,NA,  5" tall anxious ,,"NULL"',
        "",
        '9223372036854775807,,2024-02-29,"",nan,N/A',
        '1,2,2023-01-01,"""",,',
        '1,2,2023-01-01,"a\n\n1,2,2023-01-01,b,,\n",,',
        "1,2,2023-02-29,impossible day,,",
        "7.0E+11,pending,unknown,the first fault counts,,",
        "1,-2,2023-01-01,negative id,,",
        "1, 2,2023-01-01,padded id,,",
        "1,9223372036854775808,2023-01-01,id beyond 64 bits,,",
        '1,2,2023-01-01,line end in a date,"2023-01-01\n",',
        "1,2,2023-01-01,impossible time,,2023-01-01 24:00:00",
        "1,2,2023-1-1,unpadded date,,",
        "1,2,13/1/2023,impossible month,,",
        "1,2,2023-01-01,too few",
        "1,2,2023-01-01,too,many,,",
        ",,,,,",
    ]
    historical_header = 'END_DATE,"Note_Text",extra,Start_Date,note_date,pat_enc_csn_id,INDEX_PAT_ENC_CSN_ID,studyid,EXTRA\n'
    sas_columns = {
        "STUDYID": [1.0, None, 9007199254740991.0],
        "Pat_Enc_Csn_Id": [2.0, 3.0, None],
        "note_date": [23011.0, None, -1.0],
        "note_text": ["  ánimo bajo\r\n", "NA", ""],
        "start_date": [0.0, None, 22000.0],
        "end_date": [86400.0 * 23011 + 5, None, None],
    }
    sas_formats = {"note_date": "DATE", "end_date": "DATETIME"}
    files = [
        ("lf.csv", "index", "\n".join([INDEX_HEADER, *records]).encode()),
        (
            "crlf.csv",
            "index",
            "\r\n".join([INDEX_HEADER, *records, "", ""]).encode("utf-8-sig"),
        ),
        (
            "shuffled.csv",
            "historical",
            f"{historical_header},bullied 🙂,x,,2022-05-05,9,2,1,y\n,,,,,9,?,1,\n".encode(),
        ),
        (
            "ignored_column.csv",
            "index",
            f"{historical_header},text,x,,2022-05-05,9,?,1,y\n".encode(),
        ),
        ("header_only.csv", "index", INDEX_HEADER.encode()),
        ("no_index_id.csv", "historical", f"{INDEX_HEADER}\n1,2,,,,\n".encode()),
        (
            "padded.csv",
            "index",
            INDEX_HEADER.replace("note_text", "note_text ").encode(),
        ),
        ("empty.csv", "index", b""),
        ("upper.CSV", "index", INDEX_HEADER.encode()),
        ("nodotcsv", "index", f"{INDEX_HEADER}\n4,5,,,,".encode()),
        ("utf8.sas7bdat", "index", make_sas_file(sas_columns, "utf-8", sas_formats)),
        (
            "latin.sas7bdat",
            "historical",
            make_sas_file(
                {**sas_columns, "index_pat_enc_csn_id": [2.0] * 3},
                "latin-1",
                sas_formats,
            ),
        ),
        (
            "blank_text.sas7bdat",
            "index",
            make_sas_file({**sas_columns, "note_text": [""] * 3}, "utf-8", sas_formats),
        ),
        ("no_rows.sas7bdat", "index", make_sas_file(dict.fromkeys(sas_columns, ()))),
        ("no_index_id.sas7bdat", "historical", make_sas_file(sas_columns)),
        ("empty.sas7bdat", "index", b""),
        ("not_sas.sas7bdat", "index", INDEX_HEADER.encode()),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "dataset": dataset,
            "file_bytes": content,
        }
        for file_id, (name, dataset, content) in enumerate(files)
    ]
