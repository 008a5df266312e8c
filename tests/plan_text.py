"""Reading formatted physical plans."""

import re


def get_operator_inputs(plans: str, step: str, *columns: str) -> list[str]:
    """The input columns of each step of this kind that takes all the given ones."""
    inputs = re.findall(rf"\) {step}\nInput (.*)", plans)
    return [own for own in inputs if all(f"{name}#" in own for name in columns)]
