"""Sources and sinks: table readers, schema conforming and result writers."""
