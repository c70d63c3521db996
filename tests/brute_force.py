"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Hashable, Iterable


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def is_within_one_edit(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def parse_csv_fields(record: str) -> list[str | None] | None:
    """Parse a CSV record into fields with a state machine. Return None if quoting is malformed."""
    fields, field, state = [], "", "start"
    for char in record + ",":
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == ",":
            fields.append(None if state == "start" else field)
            field, state = "", "start"
        elif char == '"' and state != "plain":
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = field + char, "plain"
    return None if state == "quoted" else fields
