"""Name columns shared by the customer and employee tables."""

SHORT_NAME_COLUMNS = ("pnombre", "appaterno")
FORMAL_NAME_COLUMNS = ("pnombre", "appaterno", "apmaterno")
FULL_NAME_COLUMNS = ("pnombre", "snombre", "appaterno", "apmaterno")
