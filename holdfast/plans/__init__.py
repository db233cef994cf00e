"""Jobs that combine operators with inputs, stored tables and reporting."""
