"""Column expressions: parsing of export text and calendar parts, all JVM-side built-ins."""
