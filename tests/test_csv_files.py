"""CSV match files of different shapes give the match table of the same lines."""

from __future__ import annotations

import csv

from compare import compare_frames, data_dir
from homefield.sources.csv_files import HEADERS, read_match_csv_tree, read_match_csvs, skipped_match_csvs
from homefield.sources.match_files import MATCH_COLUMNS, build_match_table, read_match_lines


def test_files_of_any_header_encoding_and_delimiter_give_the_same_lines(spark, tmp_path):
    lines = read_match_lines(spark, data_dir("sf0.001")).toPandas()
    lines = lines[lines.source_file.isin(sorted(lines.source_file.unique())[::6])]
    lines = lines.drop_duplicates(["source_file", "line_no"]).sort_values(["source_file", "line_no"])
    for i, (name, rows) in enumerate(lines.groupby("source_file")):
        columns = [c for c in rows.columns if c not in ("source_file", "line_no", "loaded_at") and
                   rows[c].notna().any()]
        if i % 2:
            columns.reverse()
        text = rows[columns].rename(columns=lambda c: HEADERS.get(c, c).upper()).to_csv(
            index=False, sep=",;\t"[i % 3], lineterminator="\r\n" if i % 2 else "\n")
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        try:
            path.write_bytes(text.encode("cp1252" if i % 2 else "utf-8-sig"))
        except UnicodeEncodeError:  # decomposed accents have no Windows-1252 form
            path.write_bytes(text.encode("utf-8"))
    got = read_match_csvs(spark, str(tmp_path))
    assert got.schema.names == list(lines.columns)
    columns = [c for c in MATCH_COLUMNS if c != "loaded_at"] + ["line.b365h", "line.h_shots", "line.referee"]
    one_time = spark.createDataFrame(lines.assign(loaded_at=lines.loaded_at.max()), got.schema)
    want = build_match_table(one_time, None).select(*columns).toPandas()
    assert len(want) > 200
    assert compare_frames(build_match_table(got, None).select(*columns).toPandas(), want) == []


def test_odd_files(spark, tmp_path):
    (tmp_path / "X").mkdir()
    (tmp_path / "X" / "empty.csv").write_bytes(b"")
    (tmp_path / "X" / "a+b 100%.csv").write_bytes('Div;Date;HomeTeam;Note;FTHG\r\n"K;1";01/08/2020;M\xfcnster;x;2.0\r\n\r\n;;;;\r\nK;1;?;y;abc'.encode("latin-1"))
    rows = sorted(read_match_csvs(spark, str(tmp_path)).collect(), key=lambda r: r.line_no)
    assert [(r.source_file, r.line_no, r.div, r.home_team, r.fthg, r.away_team) for r in rows] == [
        ("X/a+b 100%.csv", 2, "K;1", "Münster", 2, None),
        ("X/a+b 100%.csv", 4, None, None, None, None),
        ("X/a+b 100%.csv", 5, "K", "?", None, None)]


def test_values_with_quotes_delimiters_and_line_breaks(spark, tmp_path):
    # made-up team names with every character that a CSV file has to quote
    names = ['FC "Nord"', "A;B, C", "two\nlines", "two\r\nlines", '"', "5\" x", "  Süd  ", "\t", ""]
    (tmp_path / "tree" / "X").mkdir(parents=True)
    header = ["date_text", "HomeTeam", "away_team", "fthg", "ftag", "ftr", "note"]
    for i, (sep, encoding, end) in enumerate([(",", "utf-8", "\n"), (";", "utf-8-sig", "\r\n"), (";", "cp1252", "\n"), ("\t", "cp1252", "\r")]):
        with open(tmp_path / "tree" / "X" / f"{i}.csv", "w", newline="", encoding=encoding) as file:
            rows = csv.writer(file, delimiter=sep, lineterminator=end)
            order = header if i % 2 else header[::-1]
            rows.writerow(order)
            for n, name in enumerate(names):
                row = dict(zip(header, ["01/08/2020", name, "Gäste", n, 0, "H", "x"]))
                rows.writerow([row[c] for c in order])
            rows.writerow([None] * len(order))
    (tmp_path / "tree" / "teams.csv").write_text("home_team,fthg,ftag\nA,1,2\n")
    (tmp_path / "tree" / "empty.csv").write_text("")
    root, report = str(tmp_path / "tree"), str(tmp_path / "report")
    found = read_match_csv_tree(spark, root, report).collect()
    want = [(f"X/{i}.csv", n, name.strip(" ") or None, "Gäste") for i in range(4) for n, name in enumerate(names)]
    assert sorted((r.source_file, r.fthg, r.home_team, r.away_team) for r in found) == want
    skipped = {r.source_file: r.missing_columns for r in skipped_match_csvs(spark, root).collect()}
    assert skipped == {"teams.csv": ["date_text", "away_team", "ftr"]}
    assert {r.source_file for r in spark.read.csv(report, header=True).collect()} == set(skipped)
