from pathlib import Path

import pytest
from ringledger.schemas import SchemaError
from ringledger.sources.registry import read_registry_export
from ringledger.sources.worksheets import Worksheet, import_worksheet, get_tab_folder

# Synthetic export with fake passwords and spreadsheet-style CRLF line endings.
EXPORT_CSV = (
    "Activate Report,pr,Password,,Server IP,Owner,Dialer URL,pr\r\n"
    'Y,"O\'Kesh, ""Sur""",made-up,,192.0.2.1,"two\nlines", https://a.example ,x\r\n'
    "N,off,made-up,,192.0.2.2,,,x\r\n"
    "n,007,made-up,, ,,,x\r\n"
    ",blank,made-up,,192.0.2.4,,,x\r\n"
    "Y,unplugged,made-up,,,,,x\r\n"
    ",,,,,,,\r\n"
    "No,,made-up,,192.0.2.7\r\n"
)


def read_export(spark, tmp_path, text):
    path = tmp_path / "registry.csv"
    path.write_bytes(text.encode())
    return read_registry_export(spark, str(path))


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_preserves_line_breaks_inside_cells(spark, tmp_path, line_end):
    cells = ["a\r\nb", "a\nb", "a\rb", "\r\n", "\r\na\r", '"\r\n"', "\n\r", "\r"]
    quoted = ('"' + cell.replace('"', '""') + '"' for cell in cells)
    lines = [
        "pr,Server IP,Activate Report,Dialer URL",
        *(f"{cell},,,{cell}" for cell in quoted),
    ]
    rows = read_export(spark, tmp_path, line_end.join(lines) + line_end).collect()
    assert [row.call_center for row in rows] == [row.site_url for row in rows] == cells


@pytest.fixture
def workbook(tmp_path):
    custom_header_csv = (
        "Site,Host,On,Web,Pin\nwest,192.0.2.9,Y,,made-up\neast,192.0.2.8,Y,,\n"
    )
    for index, (title, text) in enumerate(
        {"Log In": EXPORT_CSV, "1/2": custom_header_csv}.items()
    ):
        folder = Path(get_tab_folder(str(tmp_path), index, title))
        folder.mkdir(parents=True)
        (folder / "export.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_imports_worksheet_with_custom_headers(spark, workbook, caplog):
    sheet = Worksheet.pick(spark, workbook, 1)
    imported_df = import_worksheet(
        sheet, ["Site", "Host", "On", "Pin"], [("Pin", "")], ["Site"]
    )
    assert imported_df.collect() == [("1/2", "west", False)]
    assert "['Web']" in caplog.text and "made-up" not in caplog.text
    for rules, output_columns in (([("pin", "")], ["Site"]), ([], ["pin"])):
        with pytest.raises(SchemaError, match="pin is missing"):
            import_worksheet(sheet, [], rules, output_columns)


def test_missing_required_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="server_ip is missing"):
        read_export(spark, tmp_path, EXPORT_CSV.replace("Server IP", "server ip"))


def test_export_without_header_does_not_leak_passwords(spark, tmp_path, caplog):
    with pytest.raises(SchemaError) as exc_info:
        read_export(spark, tmp_path, EXPORT_CSV.partition("\r\n")[2])
    assert "made-up" not in caplog.text + str(exc_info.value)
