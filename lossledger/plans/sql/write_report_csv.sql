-- uses: loss_report
FROM loss_report
