"""Readers: raw tables with explicit schemas, XML file folders, stored SQL report files, JDBC tables."""
