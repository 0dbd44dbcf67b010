"""Column expressions: date texts, phone numbers and service codes, the XML document parser, the SQL file splitter."""
