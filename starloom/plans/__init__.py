"""Jobs: cleaning, the star schema, the warehouse build, data-quality audits and reports."""
