"""Sources and sinks: tables, the readings archive, the message stream and the keyed views."""
