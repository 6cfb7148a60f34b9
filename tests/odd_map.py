"""A small map dataset of edge cases for the tests. All data is synthetic, including the malformed XML and CSV."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import quoteattr

from streetmill.model import MAP_TABLES, name_in_files

NAME_FIXES = [
    ("Korn", "Bäckerei Korn"),
    ("Korn Filiale", "Korn"),
    ("K&K", "K und K"),
    ("keine", "none"),
    ("", "?"),
]

_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "A",
    'say "hi", ok',
    "a\\",
    "x\ty",
    "x\r\ny\r",
    "<&>'",
    "null",
    "😀",
    "～",
    "#1",
]
_LONG_TEXT = "".join(f"wort{i} " for i in range(40))
_VALUES = {
    "amenity": ["cafe", "cafe", "cafe", "restaurant", "Cafe", "cafe ", "bank"],
    "cuisine": ["cafe", "restaurant", "a;b"],
    "name": [
        *(
            "Korn",
            "Korn",
            "Korn Filiale",
            "K&K",
            "Café Süd",
            "Café Süd",
            "Cafe\u0301-su\u0308d",
            " CAFÉ SÜD",
        ),
        *(
            "Café Süde",
            "Caé Süd",
            "Café 😀üd",
            "Café Sdü",
            _LONG_TEXT,
            _LONG_TEXT,
            _LONG_TEXT[:78] + _LONG_TEXT[79:],
            _LONG_TEXT + "x",
        ),
    ],
    "wheelchair": ["yes", "yes", "no", "limited", "Yes"],
    "toilets:wheelchair": ["yes", "no"],
    "opening_hours": [
        "24/7",
        "0:00-24:00",
        "00:00-24:00",
        "00:00-24:00\n",
        "Mo-Fr 08:00-18:00; Su off",
    ],
    "phone": [
        "0621 123456",
        "+49 (0) 621 1",
        "0049621123",
        "123456",
        "0",
        "4",
        "keine",
        "0621 11;0621 22",
        "٠٦٢١",
    ],
    "fax": ["49 621 123456", "0621/12", "0033 1 23456789", "01234"],
    "addr:postcode": ["01067", "68159", "68159 ", "68159\n", "6815"],
    "addr:street:name": ["Hauptstr.", "Am Markt"],
    "maxspeed": ["50", "050", "30 mph", "50 km/h", "1000", "50\n", "mph"],
    "highway": ["bus_stop", "residential"],
    ":": ["x"],
    "": ["x"],
}
_NUMBERS = [
    None,
    "",
    " 1",
    "1\n",
    "+1",
    "1.5",
    "1e3",
    "1d",
    "NaN",
    "007",
    "-7",
    "١",
    "1" * 10,
    "9" * 18,
    "9" * 19,
]
_TIMES = [
    *(
        f"20{year}-0{month}-11T23:59:0{month}Z"
        for year in (19, 20)
        for month in (1, 2, 3)
    ),
    *(
        "2020-02-29T00:00:00Z",
        "2019-02-29T00:00:00Z",
        "2020-01-01T24:00:00Z",
        "2020-01-01T00:00:60Z",
    ),
    *(
        "1969-12-31T23:59:59Z",
        "2020-01-01",
        "2020-1-1T00:00:00Z",
        "2020-01-01T00:00:00Z\n",
        "",
        None,
    ),
]
_EDGE_CASE_COORDINATES = [
    (None, 1.0),
    (1.0, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (91.0, 0.0),
    (float("nan"), 0.0),
    (90.0, 5.0),
]
_EDGE_CASE_COORDINATES += [
    (89.9999, -170.0),
    (10.0, 179.9999),
    (10.0, -180.0),
    (0.05, -0.001),
    (1e-7, -1e-7),
]

_EDGE_CASE_XML = [
    *(
        "",
        " ",
        "text",
        "<node",
        "<node>",
        "<node/><node/>",
        "<node/>x",
        "<node></node><node></node>",
        "</node>",
    ),
    *(
        "<node></way>",
        '<node id="1" id="2"/>',
        '<node id="&"/>',
        '<node id="&#0;"/>',
        '<node id="&nbsp;"/>',
    ),
    *(
        '<node id="<"/>',
        '<node id="\ufffe"/>',
        "<node id=1/>",
        "<node></node>x",
        "<node/></node>",
        "<a>&</a>",
    ),
    *(
        "<node/>",
        " <way >\n</way > ",
        "<bounds/>",
        "<note>a &amp; b</note>",
        "<Node id='1'/>",
        "<nodes/>",
    ),
    "<node id='a/>b' user='\"&#x1F600;&#10;\n'><tag k='name' v='>'></tag></node>",
    "<way id='3'><nd/><x><tag k='no' v='no'/></x><!-- <nd ref='0'/> --><nd ref='4'>t</nd>text</way>",
    "<node id='5'><node id='6'><tag k='inner' v='x'/></node><![CDATA[</node>]]><nd ref='1'/></node>",
]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    elements = [_raw_element(rng, position) for position in range(0, 1500, 3)]
    xml_texts = [*map(_as_xml, elements), *_EDGE_CASE_XML]
    rng.shuffle(xml_texts)
    ways_tags, ways_nodes = _way_children(rng)
    return {
        "raw_elements": elements,
        "extract_xml": [(7 * index - 50, text) for index, text in enumerate(xml_texts)],
        "csv_records": _csv_records(rng),
        "nodes": [
            (id, *_position(rng), *_last_edit(rng, [None, 1, 2, 3]))
            for id in range(-3, 120)
        ],
        "ways": [(id, *_last_edit(rng, [None, "", "1", "x"])) for id in range(1, 60)],
        "nodes_tags": [
            _stored_tag(rng, _random_skewed_id(rng, 130, None)) for _ in range(2500)
        ],
        "ways_tags": ways_tags,
        "ways_nodes": ways_nodes,
        "node_edits": _edits(rng),
        "name_fixes": NAME_FIXES,
        "calendar_regions": [
            (3, 49.0, 51.0, -2.0, 0.0),
            *[(id, 50.0, 50.0011, -1.0, 0.0) for id in (2, 1)],
        ],
    }


def _random_skewed_id(
    rng: random.Random, limit: int, *extra_choices: None
) -> int | None:
    """Return a random ID, skewed so that one hot key accounts for about a third of the values."""
    return (
        1 if rng.random() < 1 / 3 else rng.choice([*range(-3, limit), *extra_choices])
    )


def _raw_tag(rng: random.Random) -> dict:
    key = rng.choice([*_VALUES, "amenity", "name", None])
    return {
        "k": key,
        "v": rng.choice(_VALUES.get(key, ["Korn"]) if rng.random() < 0.8 else _TEXTS),
    }


def _random_list_or_none(rng: random.Random, make_entry) -> list | None:
    entries = [
        make_entry() if rng.random() < 0.97 else None for _ in range(rng.randrange(7))
    ]
    return entries if rng.random() < 0.85 else None


def _raw_element(rng: random.Random, position: int) -> dict:
    def fuzz_number(valid_value: object) -> str | None:
        return str(valid_value) if rng.random() < 0.93 else rng.choice(_NUMBERS)

    def make_member() -> tuple:
        return (
            rng.choice(["relation", "relation", "way", "node", None]),
            fuzz_number(rng.randrange(30)),
            "",
        )

    return {
        "element_pos": position,
        "kind": rng.choice(
            ["node"] * 5 + ["way"] * 3 + ["relation", "relation", "Node"]
        ),
        "id": fuzz_number(_random_skewed_id(rng, 40)),
        "lat": fuzz_number(49.5),
        "lon": fuzz_number(-8),
        "user_name": rng.choice(_TEXTS),
        "uid": fuzz_number(rng.randrange(9)),
        "version_no": fuzz_number(rng.choice([1, 2, 10])),
        "changeset": fuzz_number(5),
        "edited_at": rng.choice(_TIMES),
        "tags": _random_list_or_none(rng, lambda: _raw_tag(rng)),
        "node_refs": _random_list_or_none(rng, lambda: fuzz_number(rng.randrange(45))),
        "members": _random_list_or_none(rng, make_member),
    }


def _as_xml(element: dict) -> str:
    def format_tag(name: str, attributes: dict, end: str = "/>") -> str:
        formatted_attrs = (
            f" {key}={quoteattr(value)}"
            for key, value in attributes.items()
            if isinstance(value, str)
        )
        return f"<{name}{''.join(formatted_attrs)}{end}"

    children = [
        *(format_tag("nd", {"ref": ref}) for ref in element["node_refs"] or []),
        *(format_tag("tag", entry or {}) for entry in element["tags"] or []),
        *(
            format_tag("member", dict(zip(("type", "ref", "role"), entry or ())))
            for entry in element["members"] or []
        ),
    ]
    attributes = {name_in_files(name): value for name, value in element.items()}
    return "\n".join(
        [
            format_tag(element["kind"], attributes, ">"),
            *children,
            f"</{element['kind']}>",
        ]
    )


def _position(rng: random.Random) -> tuple:
    clustered_position = (50 + rng.randrange(9) / 4096, -1 + rng.randrange(9) / 2048)
    return (
        clustered_position if rng.random() < 0.8 else rng.choice(_EDGE_CASE_COORDINATES)
    )


def _last_edit(rng: random.Random, versions: list) -> tuple:
    user = rng.choice([*_TEXTS, "bell\x07"])
    uid = _random_skewed_id(rng, 12, None)
    return (
        user,
        uid,
        rng.choice(versions),
        _random_skewed_id(rng, 9, None),
        rng.choice(_TIMES),
    )


def _stored_tag(rng: random.Random, id: int | None) -> tuple:
    key, value = _raw_tag(rng).values()
    namespace, key = key.split(":", 1) if key and ":" in key else ("regular", key)
    return (
        id,
        key,
        value if rng.random() < 0.99 else "\x00",
        namespace if rng.random() < 0.95 else None,
    )


def _way_children(rng: random.Random) -> tuple[list, list]:
    tags = [
        tag
        for tag in (_stored_tag(rng, _random_skewed_id(rng, 65)) for _ in range(700))
        if None not in tag[:3]
    ]
    way_nodes = [(1, rng.randrange(130), rng.randrange(40)) for _ in range(120)]
    for id in range(2, 65):
        nodes = [rng.randrange(122) for _ in range(rng.randrange(7))]
        ring = [
            (id, node, position if id % 7 else min(position, 1))
            for position, node in enumerate(nodes + nodes[:1])
        ]
        way_nodes += ring * (1 if id % 5 else 2)
        tags += [(id, "postal_code", rng.choice(["01067", "68159", ""]), "regular")]
        tags += [(id, "boundary", "postal_code", "regular")] * (id % 3)
    return tags, way_nodes


def _edits(rng: random.Random) -> list:
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    edits = []
    for edit_id in range(300):
        event_time = start + timedelta(
            minutes=30 * rng.randrange(40), microseconds=rng.choice([0, 0, 1, 999_999])
        )
        arrival_time = event_time + timedelta(
            seconds=600, microseconds=rng.choice([-5, 0, 1])
        )
        operation = rng.choice(["modify", "modify", "create", "delete", "Delete"])
        metadata = _last_edit(rng, [1, 2, 3, 4, 5, 7, 11, 12, 20])[:4]
        tags = _random_list_or_none(rng, lambda: _raw_tag(rng))
        verdict = rng.choice([None, True, False])
        timestamps = (event_time if rng.random() < 0.95 else None, arrival_time)
        edits.append(
            (
                edit_id,
                operation,
                _random_skewed_id(rng, 135),
                *_position(rng),
                *metadata,
                *timestamps,
                tags,
                verdict,
            )
        )
    edits += rng.sample(edits, 40) + edits[:1] * 30
    rng.shuffle(edits)
    return edits


def _csv_records(rng: random.Random) -> list:
    def format_record(fields: list[str]) -> str:
        needs_quotes = (
            rng.random() < 0.2 or any(char in field for char in '",\r\n')
            for field in fields
        )
        return ",".join(
            '"' + f.replace('"', '""') + '"' if quote else f
            for f, quote in zip(fields, needs_quotes)
        )

    def make_valid_export() -> dict[str, list[str]]:
        files = {"notes.txt": ['"', "a,b"]}
        for table in MAP_TABLES:
            columns = rng.sample([*table.columns, "extra"], len(table.columns) + 1)
            value_pools = {
                name: _TEXTS if table.columns.get(name) == "string" else _NUMBERS
                for name in columns
            }
            rows = (
                [
                    (
                        str(index)
                        if name in table.required
                        else rng.choice(value_pools[name]) or ""
                    )
                    for name in columns
                ]
                for index in range(12)
            )
            files[table.csv_name] = [
                format_record(list(map(name_in_files, columns))),
                *map(format_record, rows),
            ]
        return files

    tag_header = "id,key,value,type"
    way_header = "id,user,uid,version,changeset,timestamp"
    file_overrides = [
        *(
            {},
            {},
            {"ways.csv": []},
            {"ways.csv": [way_header]},
            {"ways.csv": ["id,user"]},
            {"ways.csv": ['"id']},
        ),
        *(
            {"ways_tags.csv": [tag_header, text]}
            for text in ("1,a,b", '1,a"b,c,d', '1,"a"b,c,d', '1,"a,b,c', "")
        ),
        *(
            {"ways_tags.csv": [tag_header, text]}
            for text in ("1,a\nb,c,d", "1,,,", ",a,b,c", "1 ,a,b,c")
        ),
        {"ways.csv": [way_header, "7,,,,,", "007,,,,,"]},
        {table.csv_name: [] for table in MAP_TABLES},
    ]
    records = [
        (export_id, file_name, text)
        for export_id, overrides in enumerate(file_overrides)
        for file_name, texts in (make_valid_export() | overrides).items()
        for text in texts
    ]
    return [(2 * index, *record) for index, record in enumerate(records)][::-1]
