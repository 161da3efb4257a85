"""Hospital records: wide sheet to seven validated tables, booking rules, doctor views, revenue."""
