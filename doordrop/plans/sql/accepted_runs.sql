SELECT * FROM report_jobs WHERE accepted
