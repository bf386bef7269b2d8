SELECT DISTINCT ate_id, length(diagnostico) AS characters,
       instr(diagnostico, 'control') AS term_position
FROM atencion
WHERE diagnostico <> ''
