WITH ${stored_tables},
${control_totals}
