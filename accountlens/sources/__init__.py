"""Sources and sinks: declared table schemas, file formats, catalog tables and CRM loading."""
