"""Generate small input tables that cover edge cases.

All data is synthetic, including the malformed JSON and dump lines.
"""

import random
import uuid
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.values import USER_FIELD_TYPES, RawRecord, parse_json, to_text

# Valid and invalid values for each declared type, as JSON literals.
LITERALS_BY_TYPE = {
    "integer": [
        *"31 -1 0 -0 40.0 0.1 -0.6 31.75 4e1 4.05e1 400E-1 1e19 9007199254740993e0 true null [1] {}".split(),
        *"9223372036854775807 9223372036854775808 -9223372036854775808".split(),
        "9" * 38 + "00000",
        "1." + "0" * 45,
        "1." + "0" * 45 + "1",
        *'"007" "+5" "40.0" "37." "-0.6" "1e3" "0x10" "1_000" "forty" "４２" "" "-"'.split(),
        '" 12\\t"',
        '"\\u000112"',
        '"12\\u00a0"',
    ],
    "number": [
        *"1.5 1.50 -0.0 0 1e-13 0.0000000000001 1.0000000000000001 3.140000000000000017 1e400 1e-400 null".split(),
        *'".5" "5." "+1E3" "1.5f" "38d" "NaN" "Infinity" "$1" "1,5" "." "1e" "0x1p3" "0e400" "1e400" [2]'.split(),
        *'"0.0000000005" "-0.0000000015" "1e28" "1e29" "99999999999999999999999999999.9999999995"'.split(),
        '" 2.25\\n"',
    ],
    "boolean": [
        *'true false 1 0 2 1.0 null "TRUE" "Yes" "oFF" "t" "n" "1.0" "maybe" ""'.split(),
        '" on "',
        '" true"',
    ],
    "timestamp": [
        *'"2024-01-05T10:00:00Z" "2024-01-05T15:30:00+05:30" "2024-01-05T10:00:00.000001Z" "2024-02-01"'.split(),
        *'"2024-01-20T00:00:00.9999999Z" "2024-01-31T16:00:00-08:00" "2024-02-10T00:00:00+23:59"'.split(),
        *("null", "1704200730"),
        *'"2023-02-29" "2024-01-05T24:00:00" "2024-01-05T23:59:60Z" "-2024-01-05T10:00:00Z" "0000-01-01"'.split(),
        *'"0001-01-01T00:00:00+01:00" "9999-12-31T23:00:00-02:00" "2024" "10:00:00" "2024-01-05Z" "2024-1-5"'.split(),
        *'"2024-01-05T10:00" "2024-01-05T10:00:00+0530" "2024-01-05t10:00:00z" "0001-01-01" "1582-10-10" ""'.split(),
        '" 2024-01-07 08:00:00\\n"',
    ],
    "string": [
        *r'"Ada" "ada" "" "null" "Z\u00e9" "Zé" "Ze\u0301" "a|b" "a\tb" "q\"\\" "😀" "1e5" "v1.2"'.split(),
        *("12.50", "1e2", "true"),
        '"Ada "',
        '{"b": 1.10, "a": [null]}',
        "null",
    ],
    "json": [
        *r'{} [] 7 false null "foo" "null" "" "[1]" "{\"z\":1.0,\"a\":2}" "{\"a\":1}x" "{\"a\":1,\"a\":2}"'.split(),
        '{"zip": "01234", "city": "A|B"}',
        '{"city":"A|B","zip":"01234"}',
        '{"geo": {"lon": 1.500, "lat": 100.0, "alt": 0.00000001}, "é": "\\u00e9\\/", "Z": [{"a": 1}, {"a": 2}]}',
        '{"huge": 1e400, "long": 0.12345678901234567890123456789012345678901230, "text": "[1e5]"}',
    ],
}
KEY_LITERALS = {
    "integer": [
        *map(str, range(2, 150)),
        '"007"',
        "8.0",
        "9e0",
        "9007199254740992",
        "9007199254740993",
        "-3",
    ],
    "string": [
        '""',
        '"a"',
        '"A"',
        '"a "',
        '"é"',
        '"e\\u0301"',
        "7",
        '"7"',
        '"😀"',
        '"Ａ"',
    ],
    "number": ["1.5", '"1.50"', "0", '"-0.0"', "2"],
    "boolean": ["true", '"yes"', "0"],
}
DELETE_MARKERS = [
    *(
        f'"_deleted_at":{value}'
        for value in (
            "true",
            "false",
            "0",
            '""',
            '"2024-01-01T00:00:00Z"',
            "null",
            "{}",
        )
    ),
    '"\\u005fdeleted_\\u0061t" : true',
    '"_deleted_at"\n:\tnull',
]
EXTRA_FIELDS = [
    *'"Age":52 "ID":3 "address.city":"x" "status":"_deleted_at" "tags":["a","a",1,[]] "":0 "q\\"?":null'.split(),
    '"prefs":{"id":1,"_deleted_at":true}',
    '"deep":' + '[{"d":' * 9 + "1e999" + "}]" * 9,
]
UNPARSEABLE_PAYLOADS = [
    *'{"id":5,"id":5} {"id":5}x {"id":5}{} {"id":5}] {"id":5},1 [{"id":5}] {"id":5,} {id:5} {"id":05} null 5'.split(),
    *'{"id":5,"a":{"b":1,"b":2}} {"id":5,"a":NaN} {"id":5,"_deleted_at":true {"id":5,1e5:1}'.split(),
    "",
    " ",
]
KEYLESS_PAYLOADS = [
    "{}",
    '{"id":null}',
    '{"id":"abc","age":"x"}',
    '{"id":12.5,"_deleted_at":true}',
    '{"ID":4}',
    *UNPARSEABLE_PAYLOADS,
]

RELAXED_JSON_PAYLOADS = [
    *"{1a:1,id:3} {a-b:1} {$a:1} {é:1} {id:3,} {id:3}x {id:three} {id:NaN} {id:3,id:4} {id:3,'id':4} [1] 7".split(),
    *"{id:3/*c*/} {id:+3} {id:.5} {'':1,id:4} {true:true,null:null,id:4} {1e5:1e5,id:5.9} {id:'-0.6'} {}".split(),
    r"""{id: 6, first_name: 'D\'Arcy "x": {y}, z', 'a1e5': [1.10, 123456789012345678901234567890123456789012]}""",
    r"""{"id": 6, "first_name": "D\'Arcy"}""",
    r"""{"id": 6, "first_name": "it's a: b"}""",
    r"""{id: 7, first_name: 'back\\'}""",
    "",
    None,
]
DATE_STRINGS = [
    *"01/16/2024 1/16/2024 02/30/2024 13/01/2024 2024/01/12 01/01/0000 01/01/-2024 yesterday 1706263921".split(),
    *(
        "01/16/2024 09:08:51",
        "01/16/2024 24:00:00",
        "4 Jan 2024",
        "28 JAN 2024",
        "4 January 2024",
        "10/10/1582",
    ),
    *(
        " january 5, 2024 ",
        "May 05, 2024",
        "Jan 5, 2024",
        "4 Jan 2024 Z",
        "03/10/2024 02:30:00",
        "01/01/+02024",
    ),
    *("005 Jan 2024", "January 005, 2024", "001/16/2024", "4 Jan 02024"),
]
# Address values that simulate manual edits to a final table.
EDITED_ADDRESSES = [
    *(
        "null",
        "",
        "Main Street",
        '"{\\"city\\":1}"',
        '[{"city":1}]',
        '{"city":1,"city":2}',
        '{"City":1,"geo":[1]}',
    ),
    '{"zip":"007","city":{"a":[]},"geo":{"lat":"1"}}',
    '{"zip":7.50,"city":null,"geo":{"lat":52.123456789012345678}}',
    f'{{"zip":{"9" * 45},"city":true,"geo":{{"lat":1.0000000000000000001e1}}}}',
]

# Maps each stream name to its fields as name:type, where * marks a key and ^ marks the cursor.
CATALOG = {
    "users": "id:integer*,first_name:string,age:integer,ltv:number,updated_at:timestamp^,address:json",
    "memberships": "team:string*,user_id:integer*,role:string,seats:integer,is_admin:boolean,updated_at:timestamp^",
    "devices": "serial:string*,revision:integer^,user_id:integer,os.version:string,battery level:number,"
    "settings:json,_deleted_at:string",
    "odd/name {é}*%20": "a.b:number*,_data:boolean*,q\"?`':integer,_Deleted_At:integer,_cursor:json,order:string^",
    "invoice_lines": "invoice:integer*,line:integer*,updated_at:timestamp^",
    "self": "n:integer*^",
    "coupons": "code:string*,updated_at:timestamp^",
    "no key": "n:integer^",
    "two cursors": "n:integer*^,m:integer^",
    "bad type": "n:integer*^,m:decimal",
    "case clash": "n:integer*^,N:integer",
    "system clash": "n:integer*^,_META:string",
}

TEXT = pa.string()
BIGINT = pa.int64()
TIME = pa.timestamp("us")
TABLE_SCHEMAS = {
    "users_raw": {
        "_raw_id": TEXT,
        "_data": TEXT,
        "_extracted_at": TIME,
        "_loaded_at": TIME,
    },
    "users_stored": dict(
        zip(
            USER_FIELD_TYPES,
            (BIGINT, TEXT, BIGINT, pa.float64(), TIME, TEXT),
            strict=True,
        )
    )
    | {"_meta": TEXT, "_raw_id": TEXT, "_extracted_at": TIME},
    "users_feed": {
        "_raw_id": TEXT,
        "sync_no": BIGINT,
        "_data": TEXT,
        "_extracted_at": TIME,
    },
    "stream_fields": {
        "field_id": BIGINT,
        "stream_name": TEXT,
        "field_name": TEXT,
        "field_type": TEXT,
    }
    | {"is_key": pa.bool_(), "is_cursor": pa.bool_(), "description": TEXT},
    "streams_feed": {
        "_raw_id": TEXT,
        "stream_name": TEXT,
        "_data": TEXT,
        "_extracted_at": TIME,
    },
    "bulk_lines": {
        "line_id": BIGINT,
        "file_name": TEXT,
        "line_no": BIGINT,
        "line_text": TEXT,
    },
    "users_relaxed": {"record_id": BIGINT, "body": TEXT, "emitted_at": TIME},
    "users_text": {"row_id": BIGINT}
    | dict.fromkeys("id first_name age ltv is_active updated_at address".split(), TEXT),
    "dates_text": {"row_id": BIGINT, "updated_at": TEXT},
    "events": {"event_id": BIGINT, "ts": TIME, "user_id": BIGINT, "event_type": TEXT}
    | {"value": pa.float64(), "props": TEXT},
}


def _parse_catalog_fields(stream):
    for entry in CATALOG[stream].split(","):
        name, _, type_spec = entry.rpartition(":")
        yield name, type_spec.rstrip("*^"), "*" in type_spec, "^" in type_spec


class _TableGenerator:
    """Generate test data with one method per table, each returning its rows as tuples."""

    def __init__(self, seed, keyless_pending):
        self.random = random.Random(seed)
        self.keyless_pending = keyless_pending
        self.pick = self.random.choice
        self.raw = self._raw_rows()

    def chance(self, probability):
        return self.random.random() < probability

    def raw_id(self):
        return str(uuid.UUID(int=self.random.getrandbits(128), version=4))

    def time(self):
        """Return a timestamp near a day, week, cutoff or DST boundary, from a pool small enough to cause many ties."""
        boundary = self.pick(
            [
                "2024-01-05T09:00",
                "2024-01-17",
                "2024-01-15",
                "2024-02-15",
                "2024-03-10T02:30",
            ]
        )
        return datetime.fromisoformat(boundary) - timedelta(
            microseconds=self.pick([0, 1])
        )

    def payload(self, stream="users"):
        members = []
        for name, field_type, is_key, _ in _parse_catalog_fields(stream):
            prefix = '"' + name.replace('"', '\\"') + '"' + self.pick([":", " : "])
            if is_key:
                members.append(
                    prefix
                    + (
                        KEY_LITERALS[field_type][0]
                        if self.chance(1 / 3)
                        else self.pick(KEY_LITERALS[field_type])
                    )
                )
            elif (
                name != "_deleted_at"
                and field_type in LITERALS_BY_TYPE
                and self.chance(0.9)
            ):
                members.append(
                    prefix
                    + self.pick(LITERALS_BY_TYPE[field_type][: self.pick([2, 7, None])])
                )
        members += [self.pick(DELETE_MARKERS)] * self.chance(0.3) + [
            self.pick(EXTRA_FIELDS)
        ] * self.chance(0.3)
        members += [
            '"is_active":' + self.pick(LITERALS_BY_TYPE["boolean"])
        ] * self.chance(0.7)
        for name in ("email", "signed_up"):
            members += [
                f'"{name}":' + self.pick(LITERALS_BY_TYPE["string"])
            ] * self.chance(0.3)
        self.random.shuffle(members)
        return self.pick(["{%s}", " { %s } "]) % self.pick([",", ",\t", ",\r\n"]).join(
            members
        )

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def _raw_rows(self):
        load_time = datetime(2024, 2, 20, 0, 0, 0, 1)
        payloads = self.with_copies([self.payload() for _ in range(900)])
        payloads.append('{"id":500,"updated_at":"9999-12-31T23:59:59.999999Z"}')
        rows = [
            (self.raw_id(), payload, self.time(), self.pick([None, load_time]))
            for payload in payloads
        ]
        load_times = [load_time, None] if self.keyless_pending else [load_time]
        return rows + [
            (self.raw_id(), payload, self.time(), loaded_at)
            for payload in KEYLESS_PAYLOADS
            for loaded_at in load_times
        ]

    def users_raw(self):
        return self.raw

    def users_stored(self):
        overrides = [
            {},
            {},
            {},
            {},
            {"age": 99},
            {"updated_at": datetime(2024, 6, 1)},
            {"id": 3},
            {"first_name": ""},
        ]
        records = (
            RawRecord(dict(zip(TABLE_SCHEMAS["users_raw"], row, strict=True)))
            for row in self.raw
        )
        rows = [
            dict(zip(TABLE_SCHEMAS["users_stored"], record.typed, strict=True))
            | self.pick([*overrides, {"_raw_id": self.raw_id()}])
            for record in records
            if record.keyed and self.chance(0.1 if record.pending else 0.5)
        ]
        for key, address in enumerate(EDITED_ADDRESSES, start=600):
            rows.append(
                rows[0] | {"id": key, "address": address, "_raw_id": self.raw_id()}
            )
        return self.with_copies([tuple(row.values()) for row in rows])

    def users_feed(self):
        rows = [
            (self.raw_id(), self.pick([-1, 2, 10]), self.payload(), self.time())
            for _ in range(900)
        ]
        return self.with_copies(
            rows
            + [(self.raw_id(), 9, payload, self.time()) for payload in KEYLESS_PAYLOADS]
        )

    def stream_fields(self):
        fields = [
            (stream, *field, self.pick([None, "It's “so”"]))
            for stream in CATALOG
            for field in _parse_catalog_fields(stream)
        ]
        return [(field_id, *field) for field_id, field in enumerate(fields)][::-1]

    def streams_feed(self):
        streams = [stream for stream in CATALOG if stream != "coupons"]
        records = [
            (stream, self.payload(stream)) for stream in streams for _ in range(80)
        ]
        records += [
            ("memberships", payload)
            for payload in (*KEYLESS_PAYLOADS, '{"team":"a"}', '{"user_id":2}')
        ]
        records += [("Users", self.payload()) for _ in range(20)]
        return self.with_copies(
            [(self.raw_id(), *record, self.time()) for record in records]
        )

    def dump_line(self, raw_ids):
        payload = self.payload().replace("\r", "").replace("\n", "")
        if "\t" in payload or self.chance(0.3):
            payload = "|" + payload.replace("|", "||") + "|"
        extracted_at = (
            self.time().isoformat(self.pick("T "))
            if self.chance(0.9)
            else self.pick(["", "||", "soon"])
        )
        suffix = self.pick(
            [
                "",
                "\t",
                "\tNULL",
                "\t\\N",
                "\t2024-03-01 00:00:00",
                "\t|2024-03-01|\textra\t|open",
            ]
        )
        line = f"{self.pick(raw_ids)}\t{payload}\t{extracted_at}{suffix}"
        return line[: self.random.randrange(len(line))] if self.chance(0.1) else line

    def bulk_lines(self):
        header, raw_ids = "_data\t_raw_id", [self.raw_id() for _ in range(12)] + [
            "",
            "||",
            "|a\tb|",
            "|a|b",
            "#1",
        ]
        edge_case_lines = [
            header,
            "",
            " ",
            "\t\t\t",
            "|",
            *(f"x\t{payload}\t2024-01-01" for payload in UNPARSEABLE_PAYLOADS),
        ]
        valid_line = 'first\t{"id":900}\t2024-01-01'
        files = {
            "plain.tsv": [header],
            "blank first line.tsv": ["", valid_line],
            "_no header": [valid_line, valid_line],
        }
        for lines in files.values():
            lines += self.with_copies(
                [self.dump_line(raw_ids) for _ in range(200)] + edge_case_lines
            )
        files |= {"only/header [1].tsv": ['header\t{"id":901}\t2024-01-01']}
        if self.keyless_pending:
            files["plain.tsv"] += [
                "same\t{}\t2024-01-01",
                'same\t{"id":"x"}\t2024-01-01',
            ]
        first_line_numbers = {"_no header": 777}
        numbered_lines = [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, first_line_numbers.get(name, 1))
        ]
        return [
            (line_id, *line)
            for line_id, line in enumerate(
                self.random.sample(numbered_lines, len(numbered_lines))
            )
        ]

    def users_relaxed(self):
        bodies = [
            self.payload()
            .replace('"age"', "age")
            .replace('"id"', self.pick(["id", "'id'"]))
            for _ in range(300)
        ]
        bodies = self.with_copies(
            bodies
            + [self.payload() for _ in range(40)]
            + RELAXED_JSON_PAYLOADS
            + KEYLESS_PAYLOADS
        )
        return [
            (record_id, body, self.time())
            for record_id, body in enumerate(bodies, start=-100)
        ]

    def users_text(self):
        texts_by_type = {
            field_type: [to_text(parse_json(literal)) for literal in literals]
            for field_type, literals in LITERALS_BY_TYPE.items()
        }
        columns = [
            *(
                texts_by_type[field_type]
                for field_type in ("integer", "string", "integer")
            ),
            texts_by_type["number"] + ["1e-999999999999"],
            texts_by_type["boolean"],
            texts_by_type["timestamp"] + DATE_STRINGS,
            [
                *LITERALS_BY_TYPE["json"],
                *UNPARSEABLE_PAYLOADS,
                *RELAXED_JSON_PAYLOADS,
                " 1.50\n",
                "1e400",
                "1 2",
                "truex",
                '"a" "b"',
            ],
        ]
        return [
            (row_id, *(column[row_id % len(column)] for column in columns))
            for row_id in range(max(map(len, columns)))
        ]

    def dates_text(self):
        return list(enumerate([*DATE_STRINGS, None, ""]))

    def events(self):
        numbers = [
            None,
            0.1,
            1e21,
            5e-324,
            1.7976931348623157e308,
            float("nan"),
            float("-inf"),
        ]
        texts = [None, "", " a ", '{"k": 1.50}', '\x00"\\é😀', "12"]
        choices = (
            [1, 2],
            [None, self.time(), self.time()],
            [None, *range(30), 2**63 - 1],
            texts,
            numbers,
            texts,
        )
        return self.with_copies([tuple(map(self.pick, choices)) for _ in range(600)])


def _write_parquet(output_dir, table_name, rows):
    records = [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])),
        f"{output_dir}/{table_name}.parquet",
    )


def write_edge_case_tables(output_dir, seed=0, keyless_pending=True):
    """Write all input tables. If `keyless_pending` is false, the raw table and dump files pass key validation."""
    generator = _TableGenerator(seed, keyless_pending)
    for table_name in TABLE_SCHEMAS:
        _write_parquet(output_dir, table_name, getattr(generator, table_name)())
    return output_dir


def write_empty_tables(output_dir):
    """Write all input tables, populating only the catalog."""
    for table_name in TABLE_SCHEMAS:
        _write_parquet(
            output_dir,
            table_name,
            (
                _TableGenerator(0, False).stream_fields()
                if table_name == "stream_fields"
                else []
            ),
        )
    return output_dir
