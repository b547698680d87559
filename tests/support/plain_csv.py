"""Reference CSV parser that reads one character at a time."""

from tillmap.sources.csv_reader import NULL_TOKENS


def parse_csv(text: str) -> tuple[str | None, list[str], list[list]]:
    """Return the parse error (if any), the header, and records null-padded to the header length."""
    records, fields, state = [], [""], "start"
    for char in text.removeprefix("\N{BYTE ORDER MARK}") + "\n":
        if state == "quoted":
            state = "after_quote" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "after_quote" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == "\n":
            fields[-1] = (
                fields[-1].removesuffix("\r") if state == "plain" else fields[-1]
            )
            if fields != [""] or state == "after_quote":
                records.append(fields)
            fields, state = [""], "start"
        elif char != "\r" or state != "after_quote":
            fields[-1], state = fields[-1] + char, "plain"
    if state == "quoted":
        return "unclosed_quote", [], []
    if not records:
        return "no_header", [], []
    header, *rows = records
    if any(len(row) > len(header) for row in rows):
        return "overlong_record", [], []
    padded = [row + [""] * (len(header) - len(row)) for row in rows]
    return (
        None,
        header,
        [[None if cell in NULL_TOKENS else cell for cell in row] for row in padded],
    )


def parse_cells(text: str) -> list[tuple]:
    _, header, rows = parse_csv(text)
    return [
        (record_no, column_no, name, cell)
        for record_no, row in enumerate(rows, 1)
        for column_no, (name, cell) in enumerate(zip(header, row), 1)
    ]
