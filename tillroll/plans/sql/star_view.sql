WITH ${stored_tables},
${star}
FROM star
