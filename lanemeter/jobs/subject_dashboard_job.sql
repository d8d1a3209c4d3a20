-- uses: subject_reports_load
SELECT file_id, report_no, if(subject = 'STANDARD', 'STD', subject) AS subject,
       avg(max_s) AS max_s, avg(avg_s) AS avg_s, avg(total_mails) AS total_mails,
       avg(min_conc) AS min_conc, avg(max_conc) AS max_conc
FROM subject_reports_load
GROUP BY ALL
