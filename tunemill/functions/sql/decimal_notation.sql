-- A pattern for a number in integer, decimal or exponent notation.
'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
