WITH ${flat_export},
${faults}
FROM faults
