"""Column expressions: text splitting, message rendering and Avro encoding/decoding."""
