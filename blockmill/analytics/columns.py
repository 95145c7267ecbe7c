"""Column expressions shared by the analytics queries."""

from blockmill.functions import amounts, times

SENDER = "lower(from_address) AS sender"
RECIPIENT = "lower(to_address) AS recipient"
UTC_DAY = f"{times.utc_day('datetime')} AS utc_day"
FEE = f"{amounts.product('gas_used', 'effective_gas_price')} AS fee_wei"

GENESIS_ADDRESS = "concat('0x', lower(address))"
HAS_CALL_DATA = "length(input) > 2"
# The method selector is the first four bytes of the call data.
SELECTOR = "lower(left(input, 10))"
