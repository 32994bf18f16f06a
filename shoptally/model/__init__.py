"""The shop's data model: table schemas, allowed values and constraints."""
