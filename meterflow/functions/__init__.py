"""Column expressions for meter timestamps, quantities and text conversion. All run in the JVM."""
