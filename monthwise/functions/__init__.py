"""Column -> Column helpers: periods, text and number formats, labels."""
