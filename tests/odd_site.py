"""A small test site populated with edge-case rows.

All data is synthetic, including the deliberately corrupted files and the error messages.
"""

import io
import json
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from readloom.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 5, 1, tzinfo=UTC)
SPECIAL_CHARS_RUN_ID = "_run/é+1%"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def write_site(site_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    site_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), site_dir / f"{name}.parquet")
    return str(site_dir)


def bases(seed: object, length: int) -> str:
    return "".join(random.Random(str(seed)).choices("ACGT", k=length))


def other_strand(seq: str) -> str:
    return seq[::-1].translate(str.maketrans("ACGT", "TGCA"))


def mutate_bases(seq: str, *offsets: int) -> str:
    substitutions = {"A": "C", "C": "G", "G": "T", "T": "A"}
    return "".join(
        substitutions.get(base, base) if n in offsets else base
        for n, base in enumerate(seq)
    )


def add_line_numbers(lines: list[str], gap: int = 1) -> list[tuple]:
    return [(1 + n * gap, line) for n, line in enumerate(lines)]


def fasta_lines(contigs: dict[str, str], width: int = 70) -> list[str]:
    wrapped = {
        name: [seq[i : i + width] for i in range(0, len(seq), width)]
        for name, seq in contigs.items()
    }
    return [
        line for name, lines in wrapped.items() for line in (f">{name} made up", *lines)
    ]


def manifest_line(
    run: str,
    sample: str = "leaf",
    study: str = "S1",
    spot: str = "200",
    total: str = "9000",
) -> str:
    fields = {
        0: run,
        2: spot,
        3: total,
        4: study,
        14: f"machine {len(sample) % 3}",
        29: sample,
    }
    return "\t".join(fields.get(n, "x") for n in range(32))


def build_zip_archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


REPEAT_SEQUENCE = bases("repeat", 220)
CONTIGS = {
    "chrB": bases("b1", 900)
    + REPEAT_SEQUENCE
    + bases("b2", 850)
    + "N" * 60
    + bases("b3", 1400)
    + "RY"
    + bases("b4", 90),
    "chrA": bases("a1", 1500)
    + mutate_bases(REPEAT_SEQUENCE, 110)
    + bases("a2", 600)
    + other_strand(REPEAT_SEQUENCE)
    + bases("a3", 460),
    "empty": "",
    "tiny": bases("tiny", 12),
    "satellite": bases("s1", 80)
    + "AG" * 560
    + bases("s2", 100)
    + "ACCGTTA" * 40
    + bases("s3", 120),
    "scäf": bases("scaffold", 1001),
}


def _genome_lines() -> list[tuple]:
    lines = [
        "ACGT before any header",
        *fasta_lines({"chrB": CONTIGS["chrB"].lower()}, 61),
    ]
    lines += [
        ">chrA\tdepth>12\r",
        CONTIGS["chrA"][:7] + "\r",
        "",
        CONTIGS["chrA"][7:] + " \t",
    ]
    lines += ["> nameless", "GGGG", ">chrB again", "TTTT", ">"]
    lines += fasta_lines(
        {name: CONTIGS[name] for name in ("empty", "tiny", "satellite", "scäf")}, 333
    )
    return [
        (line_no - 100_000, line)
        for line_no, line in add_line_numbers(lines, gap=9_001)
    ]


def simulate_read_pair(
    contig: str, start: int, insert_size: int, read_length: int = 70
) -> tuple[str, str]:
    fragment = contig[start - 1 : start - 1 + insert_size]
    return fragment[:read_length], other_strand(fragment)[:read_length]


def _raw_reads() -> list[tuple]:
    rng = random.Random(1)
    chr_a, chr_b = CONTIGS["chrA"], CONTIGS["chrB"]
    pairs = [
        simulate_read_pair(
            CONTIGS[name],
            rng.randint(1, len(CONTIGS[name]) - 320),
            rng.randint(240, 320),
        )
        for name in ["chrA", "chrB", "chrB", "scäf"] * 10
    ]
    no_seed_pair = simulate_read_pair(chr_b, 300, 280, 100)
    pairs += [
        (no_seed_pair[0], mutate_bases(no_seed_pair[1], *range(10, 100, 17))),
        (
            chr_b[980:1015] + chr_b[1019:1060],
            other_strand(chr_b[1200:1240] + "TTA" + chr_b[1240:1270]),
        ),
        (chr_b[100:150] + chr_a[700:745], other_strand(chr_b[300:370])),
        (
            mutate_bases(chr_a[800:1200], 5, 200),
            other_strand(chr_a[960:1100] + chr_a[1140:1290]),
        ),
        ("TTGACC" + chr_a[:50], other_strand(chr_a[-50:] + "GGTCAA")),
        ("ACCGTTA" * 9, "CT" * 35),
        (chr_b[1940:2060].lower(), bases("foreign", 70)),
        ("AGATCGGAAGAG" + "A" * 40, "G" * 60),
        (chr_a[50:69], chr_a[80:110]),
        (chr_a[300:370], other_strand(chr_a[300:370])),
        ("", "N"),
        *[simulate_read_pair(chr_b, 2500, 300)] * 12,
    ]
    rows = []
    for n, pair in enumerate(pairs):
        name = f"M:1:F:1:{['1101', '0001102', '999999999', 'x', '1234567890'][n % 5]}:{n}:7"
        for mate, seq in enumerate(pair if n % 2 else pair[::-1], start=1):
            qual = "".join(rng.choices("#+5" if n % 5 == 1 else "?FI", k=len(seq)))
            rows += [
                ("fresh", name, mate, seq, qual),
                (SPECIAL_CHARS_RUN_ID, f"copy.{n}", mate, seq.upper(), qual),
            ]
    rows += [
        rows[0],
        rows[0],
        (*rows[2][:3], "A" * 40, "I" * 40),
        ("fresh", "lonely", 2, chr_a[400:470], "I" * 70),
    ]
    invalid = [
        (1, None, "II"),
        (1, "AC", None),
        (2, "ACG", "II"),
        (3, "AC", "II"),
        (1, "A.é", "I é"),
        (0, "", ""),
    ]
    rows += [
        ("malformed", f"m{n % 4}", *read)
        for n, read in enumerate([*invalid, *invalid, (2, "acgn", "!~!~")])
    ]
    rows += [("single", f"s{n}", 1, chr_a[n : n + 60], "F" * 60) for n in range(3)]
    rows += [("orphans", f"o{mate}", mate, chr_b[:60], "F" * 60) for mate in (1, 2)]
    rows += [("blank", "b", mate, "", "") for mate in (1, 2)]
    for run in ("leftover", "checked", "bad_zip", "unlisted", "done0"):
        rows += [
            (run, "p", n + 1, seq, "I" * 70)
            for n, seq in enumerate(simulate_read_pair(chr_a, 100, 300))
        ]
    return rows


def _alignments() -> list[tuple]:
    rng, rows = random.Random(2), []
    for run, num_pairs in (("mapped", 150), ("mapped_too", 60), ("leftover", 3)):
        for n in range(num_pairs):
            contig = rng.choice(["chrA", "chrB", "scäf"])
            insert_size = round(rng.gauss(200, 10) if n % 3 else rng.gauss(420, 30))
            pos = (
                500
                if n % 10 == 0
                else rng.randint(1, len(CONTIGS[contig]) - insert_size)
            )
            reverse_pos = pos + (200 if n % 10 == 0 else insert_size) - 40
            for flag, read_locus, mate_locus in (
                (99, pos, reverse_pos),
                (147, reverse_pos, pos),
            ):
                seq = mutate_bases(
                    CONTIGS[contig][read_locus - 1 : read_locus + 39], rng.randrange(80)
                )
                tlen = (reverse_pos + 40 - pos) * (1 if flag == 99 else -1)
                qual = "".join(rng.choices("#5?I", k=40))
                rows.append(
                    (
                        run,
                        f"p{n}",
                        flag,
                        contig,
                        read_locus,
                        60,
                        "40M",
                        contig,
                        mate_locus,
                        tlen,
                        seq,
                        qual,
                    )
                )
    cigars = [
        "40M",
        "5S30M5S",
        "3H2S10M2I8=3D18X4H",
        "20M900N20M",
        "40S",
        "5D",
        "0M",
        "1S1P39M",
        "2D40M",
        "4M0D36M",
    ]
    cigars += ["40M", "40M\n", "M", "", "40m", "1234567890M", "1500M", None]
    for n in range(500):
        flag = rng.choice(
            [65, 81, 97, 129, 145, 161, 69, 101, 117, 0, 16, 193]
        ) | rng.choice([0] * 9 + [2, 8])
        flag |= rng.choice([0] * 12 + [256, 256, 512, 1024, 2048, 2304])
        contigs = rng.choices(
            ["chrA", "chrA", "chrB", "tiny", "empty", "unknown", "*", None], k=2
        )
        positions = rng.choices(
            [
                None,
                -5,
                0,
                1,
                961,
                1000,
                1001,
                2990,
                70_000,
                *rng.sample(range(1, 3000), 9),
            ],
            k=2,
        )
        seq = rng.choice(
            [
                None,
                "",
                bases(n, 40),
                bases(n, 40).lower(),
                CONTIGS["chrA"][1000:1040],
                "é" * 40,
            ]
        )
        qual = rng.choice([None, "", "I" * 40, "I" * 40, "5é" * 20, "II"])
        tlen = rng.choice([0, 100, -250, 9000, -(2**63)])
        alignment = (
            contigs[0],
            positions[0],
            rng.choice([0, 4, 5]),
            rng.choice(cigars),
            contigs[1],
            positions[1],
        )
        rows.append(
            (
                rng.choice(["noise", SPECIAL_CHARS_RUN_ID]),
                f"n{rng.randrange(60)}",
                flag,
                *alignment,
                tlen,
                seq,
                qual,
            )
        )
    for n in range(60):
        loci = [
            ("chrA", rng.randint(1, 2900)),
            (rng.choice(["chrA", "chrB"]), rng.randint(1, 6000)),
        ]
        for flag, read_locus, mate_locus in ((65, *loci), (145, *loci[::-1])):
            rows.append(
                (
                    f"far{n % 3}",
                    f"f{n}",
                    flag,
                    *read_locus,
                    30,
                    "10M",
                    *mate_locus,
                    0,
                    None,
                    None,
                )
            )
    unmapped_seq = mutate_bases(CONTIGS["chrB"][700:780], 15, 33, 50, 66)
    for flag, pos, seq in (
        (133, 520, other_strand(unmapped_seq)),
        (165, 800, unmapped_seq),
        (181, 800, other_strand(unmapped_seq).lower()),
    ):
        rows.append(
            (
                "mapped",
                f"lost{flag}",
                flag,
                "chrB",
                pos,
                0,
                None,
                "chrB",
                pos,
                0,
                seq,
                "I" * 80,
            )
        )
    rows.append(
        ("secondary_only", "s", 256, "chrA", 5, 0, "10M", None, None, 0, None, None)
    )
    rows.append(("deletion_only", "d", 0, "chrA", 120, 0, "10D", None, None, 0, "", ""))
    return rows + rng.sample(rows, 80) + rows[-5:]


def _archive_spots() -> list[tuple]:
    read1, read2 = simulate_read_pair(CONTIGS["chrB"], 2200, 300)
    valid = [
        (None, read1 + read2, "I" * 140, [70, 70]),
        ("", "AC", "II", [0, 2]),
        ("same", "ACG", "@+I", [3]),
    ]
    valid += [("same", "ACGT", "IIII", [1, 3]), ("none", "", "", [0, 0])]
    invalid = [
        ("a", None, "I", [1]),
        ("b", "A", None, [1]),
        ("c", "A", "I", None),
        ("d", "", "", []),
    ]
    invalid += [
        ("e", "AC", "II", [3, -1]),
        ("f", "AC", "II", [2, None]),
        ("g", "AC", "I", [1, 1]),
    ]
    invalid += [
        ("h", "ACG", "III", [1, 1, 1]),
        ("i", "AC", "II", [2**31 - 1, 2**31 - 1]),
    ]
    runs = {
        "spots": valid,
        "bad_spots": valid + invalid,
        "one_mate": valid[2:3],
        "no_bases": valid[4:],
        "fresh": invalid,
    }
    return [
        (run, n * 40_000 - 7, *spot)
        for run, spots in runs.items()
        for n, spot in enumerate(spots)
    ]


def _delivered_lines() -> list[tuple]:
    record = "r\t99\tchrA\t5\t60\t4M\t=\t9\t8\tACGT\tIIII"
    files = {
        "a_b_1.fastq": [
            "@x/1 note",
            "AC",
            "+",
            "@I",
            "@x/2/1\tnote",
            "",
            "+x",
            "",
            "@",
            "a",
            "+",
            "+",
            "@cut",
            "AC",
        ],
        "a_b_2.fastq": [
            "x",
            "A",
            "-",
            "II",
            "@y",
            "A",
            "-",
            "II",
            "@z",
            "A",
            "+",
            "II",
            "",
            "",
            "",
            "",
            "@last",
        ],
        "é +%41_1.fastq": ["@é\r", "AC\r", "+\r", "II\r"],
        "a_3.fastq": ["@x", "A", "+", "I"],
        "s.1.sam": [
            "@HD\tVN:1.6",
            "",
            record,
            record + "\tXA:i:1\tRG:Z:\tRG:Z:late\t",
            " r\t-4\t*\t0\t0\t*\t=\t000\t-0\t*\t*\tRG:Z:g 1",
            *(
                record.replace("99", flag)
                for flag in ("0x63", "+99", " 99", "2147483648", "٩٩", "")
            ),
            record.replace("\t5\t", "\t9223372036854775808\t"),
            record.rpartition("\t")[0],
        ],
    }
    return [
        (name, *line)
        for name, lines in files.items()
        for line in add_line_numbers(lines, gap=30_000)
    ]


FLAG_REPORT = """1000 + 7 in total (QC-passed reads + QC-failed reads)
25 + 0 duplicates
20 + 0 primary duplicates
940 + 5 mapped (94.00% : 71.43%)
900 + 5 primary mapped (93.75% : 71.43%)
850 + 4 properly paired (88.54% : 57.14%)
880 + 4 with itself and mate mapped (x)
20 + 1 singletons (2.08% : 14.29%)
"""
STATS_REPORT = (
    "SN\taverage length:\t149\r\nSN\taverage length:\tnote\t 1.5e2 \rSN\taverage length:\tNaN\n"
    "SN\tinsert size average:\t312.\nSN\tinsert size standard deviation:\t71.9\t# note\n sn\taverage length:\t1\n"
)
CONTIG_REPORT = "chr1\t5000\t600\t12\r\n\nchr1\tx\t +340 \t\tmore\nshort\t10\t5\nbad\t1\t1.0\t0\rneg\t1\t-4\t0\n*\t0\t0\t40"


def _report_files() -> list[tuple]:
    reports = [
        ("done0", "flagstat", FLAG_REPORT),
        ("done0", "samtools_stats", STATS_REPORT),
        ("done0", "idxstats", CONTIG_REPORT),
        (
            "old",
            "flagstat",
            "\t+10 + 0 in total duplicates\r-3 x mapped (\r\n5 + 0 Duplicates",
        ),
        ("garbled", "flagstat", "1e3 + 0 in total\n" + FLAG_REPORT),
        ("huge", "flagstat", "9223372036854775808 + 0 duplicates"),
        ("bad_zip", "flagstat", FLAG_REPORT),
        (
            SPECIAL_CHARS_RUN_ID,
            "samtools_stats",
            "SN\taverage length:\t-.5\nSN\tinsert size average:\t1d",
        ),
        *(("hollow", kind, "") for kind in ("flagstat", "samtools_stats", "idxstats")),
    ]
    return [(f"{run}.{kind}.txt", run, kind, body) for run, kind, body in reports]


def _qc_archives() -> list[tuple]:
    summary = b"PASS\tBasic\tf\r\nWARN\tGC\r\n\nno tab\nFAIL\tGC\tf\npass\tAdapter\tf\n WARN\tx\ry\nPASS\t"
    archives = {
        ("done0", 1): build_zip_archive(
            {"a/summary.txt": b"FAIL\tBasic\n", "summary.txt": summary}
        ),
        ("done0", 2): build_zip_archive(
            {
                "b/summary.txt": b"PASS\tBasic",
                "a/summary.txt": b"FAIL\tBasic\nPASS\tGC\n",
            }
        ),
        ("done0", 3): build_zip_archive({"summary.txt": b"FAIL\tThird\n"}),
        ("checked", 1): build_zip_archive({"x/y/summary.txt": summary}),
        ("mapped", 1): build_zip_archive({"summary.txt": summary}),
        ("mapped", 2): b"",
        ("spots", 1): build_zip_archive({"summary.txt": b""}),
        ("fresh", 2): build_zip_archive({"summary.txt": b"WARN\tOnly 2\n"}),
        ("bad_zip", 1): build_zip_archive({"summary.txt": summary})[:-30],
        ("mapped_too", 1): build_zip_archive({"my_summary.txt": summary}),
        ("done1", 1): build_zip_archive({"summary.txt": b"PASS\t\xff"}),
    }
    return [
        (f"{run}_{mate}_fastqc.zip", run, mate, content)
        for (run, mate), content in archives.items()
    ]


def generate_metric_record(run: str, rng: random.Random) -> dict:
    """Generate realistic metrics for one of two library types, with QC failures lowering the mapping rate."""
    total = rng.randint(10**6, 10**7)
    qc_failures = rng.choice([0, 0, 0, 1, 3])
    is_long = rng.random() < 0.4
    mapped = int(total * (rng.uniform(0.93, 0.99) - 0.03 * qc_failures))
    counts = {
        "mapped_reads": mapped,
        "properly_paired_reads": int(mapped * rng.uniform(0.9, 0.95)),
    }
    counts |= {
        "duplicate_reads": int(total * rng.uniform(0, 0.05)),
        "singletons": int(total * rng.uniform(0, 0.02)),
    }
    rate_columns = (
        "mapping_rate",
        "properly_paired_rate",
        "duplicate_rate",
        "singleton_rate",
    )
    return {
        "sample_id": run,
        "sample_name": rng.choice(
            ["leaf", "Leaf", ' a, "b"\\ ', "叶片", "UNKNOWN", ""]
        ),
        "total_reads": total,
        **counts,
        **{
            column: count / total
            for column, count in zip(rate_columns, counts.values())
        },
        "average_read_length": 150 if is_long else 100,
        "insert_size_mean": round(rng.gauss(480 if is_long else 300, 12), 1),
        "insert_size_sd": round(rng.gauss(90 if is_long else 55, 4), 1),
        "idxstats_total_mapped": mapped + 10,
        "idxstats_ref_with_mapped": 4,
        "fastqc_pass": 10 - qc_failures,
        "fastqc_warn": 1,
        "fastqc_fail": qc_failures,
        "cram_path": f"/store/{run}.cram",
        "timestamp": BASE_TIMESTAMP.timestamp() + rng.uniform(-6, 3) * 86400,
    }


def metric_file_row(
    record: dict, file_name: str | None = None, delay: float = 5
) -> tuple:
    arrival_time = datetime.fromtimestamp(
        round(record.get("timestamp") or BASE_TIMESTAMP.timestamp()) + delay, UTC
    )
    return (
        file_name or f"{record['sample_id']}.json",
        json.dumps(record, indent=2, ensure_ascii=False),
        arrival_time,
    )


def _metric_files() -> list[tuple]:
    rng = random.Random(3)
    records = [generate_metric_record(f"done{n}", rng) for n in range(60)]
    records[1] |= {"total_reads": 0, "extra": {"sample_id": 1}}
    records[2] |= {
        "total_reads": "12",
        "mapped_reads": 1.5,
        "sample_name": 7,
        "cram_path": ["x"],
        "singletons": 2**70,
    }
    records[3] |= {
        "mapping_rate": "NaN",
        "timestamp": None,
        "fastqc_fail": True,
        "insert_size_mean": {},
    }
    records[4] |= {
        "singletons": 2**63 - 1,
        "idxstats_total_mapped": 1,
        "duplicate_rate": 1.5,
        "insert_size_mean": 5e3,
    }
    records[5] |= {"timestamp": BASE_TIMESTAMP.timestamp()}
    files = [
        metric_file_row(record, delay=3600 if n == 5 else rng.choice([5, 3e5]))
        for n, record in enumerate(records)
    ]
    files += [
        metric_file_row(record, f"copy{n}.json", 1e6)
        for n, record in enumerate(records[:8])
    ]
    files += [
        metric_file_row(record | {"timestamp": 1.8e9}, f"redo{n}.json")
        for n, record in enumerate(records[3:12])
    ]
    nonstandard_names = ("single.copy.json", "single.JSON", "a.json.tmp.1")
    files += [
        metric_file_row({"sample_id": "single"}, name) for name in nonstandard_names
    ]
    body = '{"sample_id": "x"}'
    bodies = [
        "",
        "null",
        body[:-1],
        body + body,
        body + ",1",
        body + "]",
        f"[{body}]",
        body.replace('"', "'"),
    ]
    bodies += [
        '{"sample_id": ""}',
        '{"sample_id": 5}',
        "{}",
        json.dumps(body),
        f"\n {body}\r\n",
    ]
    return files + [
        (f"body{n}.json", text, BASE_TIMESTAMP) for n, text in enumerate(bodies)
    ]


def _manifest_lines() -> list[tuple]:
    header = manifest_line("Run", "sample")
    runs = "fresh malformed single orphans blank leftover checked bad_zip mapped mapped_too hollow nothing".split()
    runs += [
        "spots",
        "bad_spots",
        "one_mate",
        "no_bases",
        "body0",
        SPECIAL_CHARS_RUN_ID,
    ]
    lines = [header, "", "\t\t", " " + header, "short\tx", 'quoted\t"a\tb"']
    lines += [
        manifest_line("\u00a0padded\u2003", " a b "),
        manifest_line("a", spot=" 2"),
    ]
    lines += [manifest_line(run, f"{run} sample") for run in runs] + [
        header,
        manifest_line("fresh", "second"),
    ]
    lines += [
        manifest_line("zero", " ", spot="0"),
        manifest_line("wide", total="1" * 19),
    ]
    lines += [
        manifest_line(f"done{n}", "leaf" * (n % 3), ["S1", "S1", "S2", ""][n % 4])
        for n in range(55)
    ]
    return add_line_numbers([*lines, manifest_line("done0", study="S3")], gap=5_000)


def _store_files() -> list[tuple]:
    mapped_runs = ("mapped", "mapped_too", "hollow", "done0")
    paths = [
        f"cram/{run}.cram{suffix}" for run in mapped_runs for suffix in ("", ".crai")
    ]
    paths += [
        "cram/leftover.cram",
        "cram/leftover.cram.bak",
        "cram/fresh.cram.crai",
        "cram/.cram",
        "cram/a/b.cram",
    ]
    paths += [
        f"work/{run}/fastq/{run}_{mate}.fastq"
        for run in ("fresh", "mapped", SPECIAL_CHARS_RUN_ID)
        for mate in (1, 2)
    ]
    paths += [
        "work/single/fastq/single_1.fastq",
        "work/single/fastq/fresh_2.fastq",
        "work/spots/sra/spots/spots.sra",
    ]
    paths += [
        "work/single/sra/single",
        "work/blank/sra/blank/part/1",
        "work/short/sra/shorter/short.sra",
    ]
    paths += ["work/done0/tmp/sort.0001", "work//stray", "work/stray"]
    return [
        (path, n or None, BASE_TIMESTAMP + timedelta(hours=n * 7 % 11))
        for n, path in enumerate(paths)
    ]


def _failure_log() -> list[tuple]:
    rng = random.Random(4)
    errors = [
        None,
        "",
        "Command failed (-9): fetch x\nlog",
        "Command failed (1): fetch\ty",
        "Command failed (01): map",
    ]
    errors += [
        "Command failed (1234567890): x",
        "Command failed (1):  x",
        " Command failed (1): x",
        "disk é",
    ]
    timestamps = [
        BASE_TIMESTAMP
        + timedelta(minutes=30 * rng.randrange(40), microseconds=rng.choice([0, 0, 1]))
        for _ in range(90)
    ]
    runs = ["fresh", "single", "done0", "body0"]
    rows = [
        (rng.choice([*runs, f"r{n}"]), rng.choice(errors), failed_at)
        for n, failed_at in enumerate(timestamps)
    ]
    return (
        rows
        + rows[:9]
        + [
            ("quiet", "earlier", BASE_TIMESTAMP),
            ("quiet", None, BASE_TIMESTAMP + timedelta(days=2)),
        ]
    )


def _gene_models() -> list[tuple]:
    ranges = [("chrA", 100, 1200), ("chrA", 100, 1200), ("chrA", 1000, 1000)]
    ranges += [("chrA", 2900, 2**63 - 1), ("chrB", 1, 9000)]
    ranges += [
        ("chrA", 50, 10),
        ("chrA", 0, 10),
        ("chrA", None, 10),
        ("chrA", 5, None),
        (None, 1, 10),
        ("empty", 1, 1),
    ]
    ranges += [
        ("unknown", 1, 10**8),
        ("tiny", 12, 13),
        ("tiny", 13, 14),
        ("satellite", 1, 50),
        ("scäf", 990, 1001),
    ]
    return [(n, f"gene{n}", *span, "+") for n, span in enumerate(ranges)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table in a reproducible random order."""
    tables = {
        "manifest_lines": _manifest_lines(),
        "genome_lines": _genome_lines(),
        "gene_models": _gene_models(),
        "archive_spots": _archive_spots(),
        "raw_reads": _raw_reads(),
        "alignments": _alignments(),
        "delivered_lines": _delivered_lines(),
        "report_files": _report_files(),
        "qc_archives": _qc_archives(),
        "metric_files": _metric_files(),
        "store_files": _store_files(),
        "failure_log": _failure_log(),
    }
    return {
        name: random.Random(5).sample(rows, len(rows)) for name, rows in tables.items()
    }
