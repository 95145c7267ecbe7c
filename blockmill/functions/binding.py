"""Local variable bindings within a single SQL expression."""


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`.

    Unlike a projected column, the value is only computed for rows that reach the enclosing branch.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
