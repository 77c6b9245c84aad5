"""Currencies included in the blended price and the FX pairs used to convert them."""

BASE_CURRENCY = "USD"
FOREIGN_CURRENCIES = ("EUR", "JPY")
CURRENCIES = (BASE_CURRENCY, *FOREIGN_CURRENCIES)
PAIRS = tuple(currency + BASE_CURRENCY for currency in FOREIGN_CURRENCIES)
