"""The pipelines: silver, gold and analytics tables, audits, reports and refresh jobs."""
