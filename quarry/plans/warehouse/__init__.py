"""Sales warehouse: raw CRM / ERP extracts -> bronze -> cleaned silver -> gold star schema -> audit."""
